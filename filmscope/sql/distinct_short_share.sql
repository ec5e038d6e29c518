-- Per year, the share of distinct title ids that are shorts (first row per id by year, then runtime).
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY release_year, runtime NULLS LAST) AS rn FROM tagged
)
SELECT CAST(trunc(release_year) AS INTEGER) AS release_year, 100.0 * count(*) FILTER (WHERE is_short) / count(*) AS short_pct
FROM firsts WHERE rn = 1 GROUP BY 1
