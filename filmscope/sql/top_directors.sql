-- Directors with at least five popular titles and a mean rating of at least 7.5, compared as decimals.
result AS (
  SELECT Director AS director, avg(rating) AS mean, count(*) AS n
  FROM popular WHERE Director IS NOT NULL GROUP BY Director
  HAVING count(*) >= 5 AND sum(CAST(rating AS DECIMAL(20, 6))) >= 7.5 * count(*)
)
SELECT * FROM result
