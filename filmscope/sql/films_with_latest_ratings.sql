-- Films with rating columns refreshed from the newest capture where it has a value.
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, snapshot_id DESC) AS rn FROM rating_snapshots
),
latest AS (
  SELECT id, captured_at,
    CASE WHEN regexp_matches(IMDB_Rating, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
         THEN TRY_CAST(trim(IMDB_Rating) AS DOUBLE) END AS rating,
    AverageRating, vote_average, vote_count
  FROM ranked WHERE rn = 1
)
SELECT f.id, f.title, f.release_year,
  coalesce(l.rating, f.rating) AS IMDB_Rating,
  coalesce(l.AverageRating, f.AverageRating) AS AverageRating,
  coalesce(l.vote_average, f.vote_average) AS vote_average,
  coalesce(l.vote_count, f.vote_count) AS vote_count,
  l.captured_at AS rating_as_of
FROM films f LEFT JOIN latest l USING (id)
