-- Share of timed lines per year with runtime of 60 minutes or less.
result AS (
  SELECT CAST(trunc(release_year) AS INTEGER) AS release_year, 100.0 * count(*) FILTER (WHERE runtime <= 60) / count(*) AS short_pct
  FROM timed GROUP BY 1
)
SELECT * FROM result
