-- One row per catalog line and tag (a NULL genre for an empty or malformed list).
result AS (SELECT id, title, genre, runtime, release_year FROM genre_rows)
SELECT * FROM result
