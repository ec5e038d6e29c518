-- Pearson r per ordered pair, each pair on its own complete rows; NULL when constant.
cols AS (
  SELECT AverageRating AS c1, runtime AS c2, budget AS c3, revenue AS c4, release_year AS c5 FROM films
),
names AS (
  SELECT * FROM (VALUES (1, 'AverageRating'), (2, 'runtime'), (3, 'budget'), (4, 'revenue'), (5, 'release_year')) t(i, name)
),
long AS (
  SELECT a.name AS col_a, b.name AS col_b, a.i AS ia, b.i AS ib,
    CASE a.i WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 ELSE c5 END AS y,
    CASE b.i WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 ELSE c5 END AS x
  FROM cols CROSS JOIN names a CROSS JOIN names b
),
stats AS (
  SELECT col_a, col_b, ia, ib, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
  FROM long GROUP BY ALL
)
SELECT col_a, col_b,
  CASE WHEN ia = ib THEN CASE WHEN sxx > 0 THEN 1.0 END
       WHEN sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
FROM stats
