-- Winning change per title id (latest changed_at, ties to larger update_id) and catalog membership.
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) AS rn FROM title_updates
),
w AS (SELECT *, lower(trim(change_kind)) = 'delete' AS del FROM ranked WHERE rn = 1)
SELECT w.id, del AS is_deleted, w.id IN (SELECT id FROM film_titles WHERE id IS NOT NULL) AS in_catalog,
  update_id AS applied_update_id, changed_at AS applied_changed_at,
  CASE WHEN NOT del THEN w.title END AS title,
  CASE WHEN NOT del THEN w.release_date END AS release_date,
  CASE WHEN NOT del THEN w.release_year END AS release_year,
  CASE WHEN NOT del THEN w.runtime END AS runtime,
  CASE WHEN NOT del THEN w.genres_list END AS genres_list,
  CASE WHEN NOT del THEN w.budget END AS budget,
  CASE WHEN NOT del THEN w.revenue END AS revenue,
  CASE WHEN NOT del THEN w.AverageRating END AS AverageRating,
  CASE WHEN NOT del THEN w.IMDB_Rating END AS IMDB_Rating,
  CASE WHEN NOT del THEN w.vote_average END AS vote_average,
  CASE WHEN NOT del THEN w.vote_count END AS vote_count,
  CASE WHEN NOT del THEN w.Director END AS Director,
  CASE WHEN NOT del THEN w.Star1 END AS Star1,
  CASE WHEN NOT del THEN w.Writer END AS Writer,
  CASE WHEN NOT del THEN w.homepage END AS homepage,
  CASE WHEN NOT del THEN w.overview_sentiment END AS overview_sentiment
FROM w
