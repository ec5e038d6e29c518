-- Mean AverageRating per 10-minute runtime bin up to 240 minutes; the best bin marked.
bins AS (
  SELECT CAST(floor(runtime / 10) * 10 AS INTEGER) AS runtime_bin, avg(AverageRating) AS avg_rating
  FROM films WHERE runtime <= 240 GROUP BY 1
)
SELECT runtime_bin, avg_rating,
  (row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, runtime_bin) = 1 AND avg_rating IS NOT NULL) AS is_peak
FROM bins
