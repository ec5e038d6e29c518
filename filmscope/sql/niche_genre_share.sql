-- Shares of the genres outside the top ten, with their mean share, decade tail total and its peak.
tail AS (
  SELECT s.decade, s.genre, s.pct FROM decade_shares s JOIN genre_ranks r USING (genre) WHERE r.genre_rank > 10
),
stats AS (
  SELECT decade, genre, pct, avg(pct) OVER (PARTITION BY genre) AS mean_pct, sum(pct) OVER (PARTITION BY decade) AS tail_pct
  FROM tail
)
SELECT decade, genre, pct, mean_pct, tail_pct, max(tail_pct) OVER () AS max_tail_pct FROM stats
