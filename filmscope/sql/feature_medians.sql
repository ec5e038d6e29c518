-- Median of each numeric model feature over rated films (scores fitted on all rated films).
rated AS (SELECT * FROM films WHERE rating IS NOT NULL),
overall AS (SELECT avg(vote_average) AS g FROM rated),
d AS (SELECT Director AS name, coalesce(avg(vote_average), (SELECT g FROM overall)) AS s FROM rated WHERE Director IS NOT NULL GROUP BY 1),
st AS (SELECT Star1 AS name, coalesce(avg(vote_average), (SELECT g FROM overall)) AS s FROM rated WHERE Star1 IS NOT NULL GROUP BY 1),
wr AS (SELECT Writer AS name, coalesce(avg(vote_average), (SELECT g FROM overall)) AS s FROM rated WHERE Writer IS NOT NULL GROUP BY 1),
feat AS (
  SELECT r.runtime, r.budget, r.revenue, r.release_year, CAST(month(r.date_val) AS DOUBLE) AS release_month,
    CASE WHEN r.budget > 1000 THEN (r.revenue - r.budget) / r.budget ELSE 0.0 END AS roi,
    CASE WHEN r.homepage IS NOT NULL THEN 1.0 ELSE 0.0 END AS has_homepage,
    r.overview_sentiment,
    coalesce(d.s, (SELECT g FROM overall)) AS Director_Score,
    coalesce(st.s, (SELECT g FROM overall)) AS Star1_Score,
    coalesce(wr.s, (SELECT g FROM overall)) AS Writer_Score
  FROM rated r LEFT JOIN d ON r.Director = d.name LEFT JOIN st ON r.Star1 = st.name LEFT JOIN wr ON r.Writer = wr.name
)
SELECT * FROM (VALUES
  ('runtime', 1, (SELECT quantile_cont(runtime, 0.5) FROM feat)),
  ('budget', 2, (SELECT quantile_cont(budget, 0.5) FROM feat)),
  ('revenue', 3, (SELECT quantile_cont(revenue, 0.5) FROM feat)),
  ('release_year', 4, (SELECT quantile_cont(release_year, 0.5) FROM feat)),
  ('release_month', 5, (SELECT quantile_cont(release_month, 0.5) FROM feat)),
  ('roi', 6, (SELECT quantile_cont(roi, 0.5) FROM feat)),
  ('has_homepage', 7, (SELECT quantile_cont(has_homepage, 0.5) FROM feat)),
  ('overview_sentiment', 8, (SELECT quantile_cont(overview_sentiment, 0.5) FROM feat)),
  ('Director_Score', 9, (SELECT quantile_cont(Director_Score, 0.5) FROM feat)),
  ('Star1_Score', 10, (SELECT quantile_cont(Star1_Score, 0.5) FROM feat)),
  ('Writer_Score', 11, (SELECT quantile_cont(Writer_Score, 0.5) FROM feat))
) t(feature, position, median)
