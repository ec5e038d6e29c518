-- Whole-table count, mean, interpolated median, minimum and maximum of numeric films columns.
long AS (
  SELECT UNNEST([
    {'c': 'runtime', 'v': runtime}, {'c': 'budget', 'v': budget}, {'c': 'revenue', 'v': revenue},
    {'c': 'release_year', 'v': release_year}, {'c': 'AverageRating', 'v': AverageRating}, {'c': 'IMDB_Rating', 'v': rating},
    {'c': 'vote_average', 'v': vote_average}, {'c': 'vote_count', 'v': vote_count},
    {'c': 'overview_sentiment', 'v': overview_sentiment}]) AS s
  FROM films
),
names AS (
  SELECT * FROM (VALUES ('runtime'), ('budget'), ('revenue'), ('release_year'), ('AverageRating'), ('IMDB_Rating'),
                        ('vote_average'), ('vote_count'), ('overview_sentiment')) t(column_name)
),
stats AS (
  SELECT s.c AS column_name, count(s.v) AS n, avg(s.v) AS mean, quantile_cont(s.v, 0.5) AS median, min(s.v) AS min, max(s.v) AS max
  FROM long GROUP BY 1
)
SELECT column_name, coalesce(n, 0) AS n, mean, median, min, max FROM names LEFT JOIN stats USING (column_name)
