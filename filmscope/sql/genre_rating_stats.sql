-- AverageRating statistics per genre with more than 500 ratings; three best and worst marked.
stats AS (
  SELECT genre, avg(AverageRating) AS mean, stddev_samp(AverageRating) AS std, count(AverageRating) AS n
  FROM (SELECT UNNEST(genres_list) AS genre, AverageRating FROM films) GROUP BY genre HAVING count(AverageRating) > 500
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY mean DESC, genre) AS d, row_number() OVER (ORDER BY mean ASC, genre) AS a FROM stats
)
SELECT genre, mean, std, n, CASE WHEN d <= 3 THEN 'top' WHEN a <= 3 THEN 'bottom' END AS tier FROM ranked
