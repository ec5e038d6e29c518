-- Yearly count, mean and exact median runtime of films; the median smoothed over five rows.
stats AS (
  SELECT CAST(trunc(release_year) AS INTEGER) AS release_year, count(runtime) AS n, avg(runtime) AS mean_runtime,
         quantile_cont(runtime, 0.5) AS median_runtime
  FROM films GROUP BY 1
)
SELECT release_year, n, mean_runtime, median_runtime,
  CASE WHEN count(median_runtime) OVER w = 5 THEN avg(median_runtime) OVER w END AS runtime_trend_5
FROM stats WINDOW w AS (ORDER BY release_year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
