-- Lines whose release-date year and truncated release_year differ.
pairs AS (
  SELECT id, CAST(year(date_val) AS INTEGER) AS date_year, CAST(trunc(year_num) AS INTEGER) AS year FROM typed
)
SELECT id, date_year, year, date_year - year AS diff
FROM pairs WHERE date_year IS NOT NULL AND year IS NOT NULL AND date_year <> year
