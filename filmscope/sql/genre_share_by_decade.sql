-- Decade shares of the ten overall most frequent film genres.
result AS (
  SELECT s.decade, s.genre, CAST(r.genre_rank AS INTEGER) AS genre_rank, s.n, s.pct
  FROM decade_shares s JOIN genre_ranks r USING (genre) WHERE r.genre_rank <= 10
)
SELECT * FROM result
