-- Tag occurrences per decade x every film genre, zero-filled, with the decade share.
result AS (SELECT decade, genre, n, pct FROM decade_shares)
SELECT * FROM result
