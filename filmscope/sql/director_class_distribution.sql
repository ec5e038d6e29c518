-- Rating quartiles and a 100-point Gaussian kernel density per director class of popular films.
top AS (
  SELECT Director FROM popular WHERE Director IS NOT NULL GROUP BY Director
  HAVING count(*) >= 5 AND sum(CAST(rating AS DECIMAL(20, 6))) >= 7.5 * count(*)
),
labelled AS (
  SELECT p.rating,
         CASE WHEN t.Director IS NOT NULL THEN 'Top Tier Directors' ELSE 'Regular Directors' END AS director_class
  FROM popular p LEFT JOIN top t ON p.Director = t.Director
),
stats AS (
  SELECT director_class, count(rating) AS n, stddev_samp(rating) * pow(count(rating), -0.2) AS h,
         min(rating) AS vmin, max(rating) AS vmax, quantile_cont(rating, 0.25) AS q1,
         quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3
  FROM labelled GROUP BY 1
),
grid AS (
  SELECT director_class, n, h, q1, median, q3, CAST(k AS INTEGER) AS point,
         (vmin - 2 * h) + k * ((vmax + 2 * h) - (vmin - 2 * h)) / 99 AS rating
  FROM stats, range(100) r(k) WHERE h IS NOT NULL AND h > 0
)
SELECT g.director_class, g.q1, g.median, g.q3, g.point, g.rating,
       sum(exp(-pow(g.rating - l.rating, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN labelled l ON g.director_class = l.director_class
GROUP BY g.director_class, g.q1, g.median, g.q3, g.point, g.rating, g.n, g.h
