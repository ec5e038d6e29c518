-- Newest capture per title (latest captured_at, ties to larger snapshot_id) and distinct capture count.
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, snapshot_id DESC) AS rn,
         count(DISTINCT snapshot_id) OVER (PARTITION BY id) AS n_captures
  FROM rating_snapshots
)
SELECT id, captured_at, snapshot_id,
  CASE WHEN regexp_matches(IMDB_Rating, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
       THEN TRY_CAST(trim(IMDB_Rating) AS DOUBLE) END AS IMDB_Rating,
  AverageRating, vote_average, vote_count, n_captures
FROM ranked WHERE rn = 1
