-- Shared common table expressions for the reference SQL (DuckDB).
-- raw:   film_titles with missing-value tokens as NULL in every text column.
-- typed: raw plus parsed numbers, ISO dates and tag lists (NULL where text does not parse).
-- films: the cleaned feature films (year 1910-2025, runtime > 60, valid tags).
WITH
raw AS (
  SELECT
    id,
    CASE WHEN title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE title END AS title,
    CASE WHEN release_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE release_date END AS release_date,
    CASE WHEN release_year IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE release_year END AS release_year,
    CASE WHEN runtime IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE runtime END AS runtime,
    CASE WHEN genres_list IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE genres_list END AS genres_list,
    budget,
    revenue,
    AverageRating,
    CASE WHEN IMDB_Rating IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE IMDB_Rating END AS IMDB_Rating,
    vote_average,
    vote_count,
    CASE WHEN Director IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Director END AS Director,
    CASE WHEN Star1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Star1 END AS Star1,
    CASE WHEN Writer IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Writer END AS Writer,
    CASE WHEN homepage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE homepage END AS homepage,
    overview_sentiment,
    CASE WHEN original_language IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE original_language END AS original_language,
    CASE WHEN overview IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE overview END AS overview
  FROM film_titles
),
typed AS (
  SELECT
    *,
    CASE WHEN regexp_matches(release_year, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(release_year) AS DOUBLE) END AS year_num,
    CASE WHEN regexp_matches(runtime, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(runtime) AS DOUBLE) END AS runtime_num,
    CASE WHEN regexp_matches(IMDB_Rating, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(IMDB_Rating) AS DOUBLE) END AS rating_num,
    CASE WHEN regexp_matches(release_date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(release_date AS DATE) END AS date_val,
    CASE WHEN regexp_matches(genres_list, '^\s*\[\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")\s*(,\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*")\s*)*)?\]\s*$')
         THEN list_transform(regexp_extract_all(genres_list, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*\"'),
                             lambda x: regexp_replace(x[2:-2], '\\(.)', '\1', 'g'))
    END AS tags
  FROM raw
),
films AS (
  SELECT
    id, title, release_date, year_num AS release_year, runtime_num AS runtime, tags AS genres_list,
    budget, revenue, AverageRating, IMDB_Rating, vote_average, vote_count, Director, Star1, Writer,
    homepage, overview_sentiment, original_language, overview,
    rating_num AS rating, date_val
  FROM typed
  WHERE id IS NOT NULL AND title IS NOT NULL AND year_num BETWEEN 1910 AND 2025 AND runtime_num > 60
    AND len(tags) > 0 AND NOT list_contains(tags, 'Unknown')
),
popular AS (
  SELECT * FROM films WHERE rating IS NOT NULL AND vote_count > 100
),
timed AS (
  SELECT id, runtime_num AS runtime, year_num AS release_year, genres_list, tags
  FROM typed t
  WHERE t.runtime IS NOT NULL AND t.release_year IS NOT NULL AND t.genres_list IS NOT NULL
    AND runtime_num > 0 AND year_num BETWEEN 1910 AND 2025
),
genre_rows AS (
  SELECT id, title, UNNEST(CASE WHEN tags IS NULL OR len(tags) = 0 THEN [NULL::VARCHAR] ELSE tags END) AS genre,
         runtime_num AS runtime, year_num AS release_year
  FROM typed t
  WHERE t.id IS NOT NULL AND t.title IS NOT NULL AND t.genres_list IS NOT NULL AND t.runtime IS NOT NULL
    AND t.release_year IS NOT NULL
),
tagged AS (
  SELECT *, coalesce(runtime <= 60, false) AS is_short
  FROM genre_rows
  WHERE genre IS NOT NULL AND release_year BETWEEN 1910 AND 2025
),
film_tags AS (
  SELECT CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade, UNNEST(genres_list) AS genre FROM films
),
decade_counts AS (
  SELECT d.decade, g.genre, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT decade FROM film_tags) d
  CROSS JOIN (SELECT DISTINCT genre FROM film_tags) g
  LEFT JOIN (SELECT decade, genre, count(*) AS n FROM film_tags GROUP BY ALL) c
    ON c.decade = d.decade AND c.genre = g.genre
),
decade_shares AS (
  SELECT decade, genre, n, 100.0 * n / sum(n) OVER (PARTITION BY decade) AS pct FROM decade_counts
),
genre_ranks AS (
  SELECT genre, row_number() OVER (ORDER BY sum(n) DESC, genre) AS genre_rank FROM decade_counts GROUP BY genre
)
