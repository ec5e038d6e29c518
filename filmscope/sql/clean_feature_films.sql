-- The cleaned feature films with every column.
result AS (
  SELECT id, title, release_date, release_year, runtime, genres_list, budget, revenue, AverageRating, IMDB_Rating,
         vote_average, vote_count, Director, Star1, Writer, homepage, overview_sentiment, original_language, overview
  FROM films
)
SELECT * FROM result
