-- AverageRating of single, dual and multi-genre films per decade.
mix AS (
  SELECT CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade,
         CASE WHEN len(genres_list) = 1 THEN '1. Single Genre' WHEN len(genres_list) = 2 THEN '2. Dual Genre'
              ELSE '3. Multi Genre (3+)' END AS complexity,
         AverageRating
  FROM films
)
SELECT decade, complexity, count(*) AS n_titles, count(AverageRating) AS n_rated, avg(AverageRating) AS mean_rating
FROM mix GROUP BY decade, complexity
