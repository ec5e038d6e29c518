-- Title ids on two or more lines with their number of distinct versions.
versions AS (
  SELECT id, count(*) AS copies FROM film_titles WHERE id IS NOT NULL GROUP BY id, title, release_date, release_year, runtime, genres_list, budget, revenue, AverageRating, IMDB_Rating, vote_average, vote_count, Director, Star1, Writer, homepage, overview_sentiment, original_language, overview
)
SELECT id, sum(copies)::BIGINT AS n_lines, count(*) AS n_versions, count(*) > 1 AS conflicting
FROM versions GROUP BY id HAVING sum(copies) >= 2
