-- Sorted tag vocabulary of rated films with the lines holding each tag.
rated AS (SELECT * FROM films WHERE rating IS NOT NULL),
counts AS (SELECT tag, count(*) AS n_lines FROM (SELECT UNNEST(list_distinct(genres_list)) AS tag FROM rated) GROUP BY tag)
SELECT tag, CAST(row_number() OVER (ORDER BY tag) AS INTEGER) AS position, 'Genre_' || tag AS column_name, n_lines
FROM counts
