-- Mean known-tag count per year with a five-row trailing mean.
lines AS (
  SELECT CAST(trunc(year_num) AS INTEGER) AS release_year,
         coalesce(len(list_filter(tags, lambda t: t <> 'Unknown')), 0) AS n_genres
  FROM typed WHERE genres_list IS NOT NULL AND year_num BETWEEN 1910 AND 2025
),
means AS (SELECT release_year, avg(n_genres) AS avg_genres FROM lines WHERE n_genres >= 1 GROUP BY 1)
SELECT release_year, avg_genres,
  CASE WHEN count(avg_genres) OVER w = 5 THEN avg(avg_genres) OVER w END AS trend_5
FROM means WINDOW w AS (ORDER BY release_year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
