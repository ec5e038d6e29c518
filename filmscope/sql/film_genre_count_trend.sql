-- Mean tag-list length of films per year with a five-row trailing mean.
means AS (
  SELECT CAST(trunc(release_year) AS INTEGER) AS release_year, avg(len(genres_list)) AS avg_genres FROM films GROUP BY 1
)
SELECT release_year, avg_genres,
  CASE WHEN count(avg_genres) OVER w = 5 THEN avg(avg_genres) OVER w END AS trend_5
FROM means WINDOW w AS (ORDER BY release_year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
