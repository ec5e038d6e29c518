-- ROI quartiles per tag of films with budget and revenue above 10,000; a film counts once per distinct tag.
lines AS (
  SELECT UNNEST(list_distinct(genres_list)) AS genre, (revenue - budget) / budget AS roi
  FROM films WHERE budget > 10000 AND revenue > 10000
)
SELECT genre, count(roi) AS n, quantile_cont(roi, 0.25) AS q1, quantile_cont(roi, 0.5) AS median,
       quantile_cont(roi, 0.75) AS q3
FROM lines GROUP BY genre
