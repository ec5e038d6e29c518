-- Single, dual and multi-genre lines per year, zero-filled over the labels that occur.
lines AS (
  SELECT CAST(trunc(year_num) AS INTEGER) AS release_year,
         coalesce(len(list_filter(tags, lambda t: t <> 'Unknown')), 0) AS n_genres
  FROM typed WHERE genres_list IS NOT NULL AND year_num BETWEEN 1910 AND 2025
),
labelled AS (
  SELECT release_year, CASE WHEN n_genres = 1 THEN '1. Single Genre' WHEN n_genres = 2 THEN '2. Dual Genre'
                            ELSE '3. Multi Genre (3+)' END AS complexity
  FROM lines WHERE n_genres >= 1
),
grid AS (
  SELECT y.release_year, c.complexity, coalesce(k.n, 0) AS n
  FROM (SELECT DISTINCT release_year FROM labelled) y
  CROSS JOIN (SELECT DISTINCT complexity FROM labelled) c
  LEFT JOIN (SELECT release_year, complexity, count(*) AS n FROM labelled GROUP BY ALL) k
    ON k.release_year = y.release_year AND k.complexity = c.complexity
)
SELECT release_year, complexity, n, 100.0 * n / sum(n) OVER (PARTITION BY release_year) AS pct FROM grid
