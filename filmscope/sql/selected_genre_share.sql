-- Decade shares of Western, War, History and Music with the 1950 Western cell marked.
result AS (
  SELECT decade, genre, pct, (genre = 'Western' AND decade = 1950) AS is_marked
  FROM decade_shares WHERE genre IN ('Western', 'War', 'History', 'Music')
)
SELECT * FROM result
