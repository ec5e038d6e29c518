-- Rating summary per director of popular films.
result AS (
  SELECT Director AS director, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) AS std,
         min(rating) AS min, max(rating) AS max
  FROM popular WHERE Director IS NOT NULL GROUP BY Director
)
SELECT * FROM result
