-- Catalog lines per calendar year of a valid ISO release date.
result AS (
  SELECT CAST(year(date_val) AS INTEGER) AS year, count(*) AS n_titles FROM typed WHERE date_val IS NOT NULL GROUP BY 1
)
SELECT * FROM result
