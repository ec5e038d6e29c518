-- Model input in long form: per rated line, the 11 numeric features filled with their medians, then one-hot tags.
rated AS (SELECT * FROM films WHERE rating IS NOT NULL),
overall AS (SELECT avg(vote_average) AS g FROM rated),
d AS (SELECT Director AS name, coalesce(avg(vote_average), (SELECT g FROM overall)) AS s FROM rated WHERE Director IS NOT NULL GROUP BY 1),
st AS (SELECT Star1 AS name, coalesce(avg(vote_average), (SELECT g FROM overall)) AS s FROM rated WHERE Star1 IS NOT NULL GROUP BY 1),
wr AS (SELECT Writer AS name, coalesce(avg(vote_average), (SELECT g FROM overall)) AS s FROM rated WHERE Writer IS NOT NULL GROUP BY 1),
feat AS (
  SELECT r.id, r.rating AS label, r.genres_list,
    CAST(r.runtime AS DOUBLE) AS runtime, CAST(r.budget AS DOUBLE) AS budget, CAST(r.revenue AS DOUBLE) AS revenue,
    CAST(r.release_year AS DOUBLE) AS release_year, CAST(month(r.date_val) AS DOUBLE) AS release_month,
    CAST(CASE WHEN r.budget > 1000 THEN (r.revenue - r.budget) / r.budget ELSE 0.0 END AS DOUBLE) AS roi,
    CASE WHEN r.homepage IS NOT NULL THEN 1.0 ELSE 0.0 END AS has_homepage,
    CAST(r.overview_sentiment AS DOUBLE) AS overview_sentiment,
    CAST(coalesce(d.s, (SELECT g FROM overall)) AS DOUBLE) AS Director_Score,
    CAST(coalesce(st.s, (SELECT g FROM overall)) AS DOUBLE) AS Star1_Score,
    CAST(coalesce(wr.s, (SELECT g FROM overall)) AS DOUBLE) AS Writer_Score
  FROM rated r LEFT JOIN d ON r.Director = d.name LEFT JOIN st ON r.Star1 = st.name LEFT JOIN wr ON r.Writer = wr.name
),
long AS (
  SELECT id, label, UNNEST([
    {'feature': 'runtime', 'position': 1, 'value': runtime},
    {'feature': 'budget', 'position': 2, 'value': budget},
    {'feature': 'revenue', 'position': 3, 'value': revenue},
    {'feature': 'release_year', 'position': 4, 'value': release_year},
    {'feature': 'release_month', 'position': 5, 'value': release_month},
    {'feature': 'roi', 'position': 6, 'value': roi},
    {'feature': 'has_homepage', 'position': 7, 'value': has_homepage},
    {'feature': 'overview_sentiment', 'position': 8, 'value': overview_sentiment},
    {'feature': 'Director_Score', 'position': 9, 'value': Director_Score},
    {'feature': 'Star1_Score', 'position': 10, 'value': Star1_Score},
    {'feature': 'Writer_Score', 'position': 11, 'value': Writer_Score}
  ]) AS f
  FROM feat
),
med AS (SELECT f.feature AS feature, quantile_cont(f.value, 0.5) AS median FROM long GROUP BY 1),
vocab AS (
  SELECT tag, row_number() OVER (ORDER BY tag) AS position FROM (SELECT DISTINCT UNNEST(genres_list) AS tag FROM rated)
)
SELECT l.id, l.label, l.f.feature AS feature, CAST(l.f.position AS INTEGER) AS position,
       coalesce(l.f.value, m.median) AS value
FROM long l JOIN med m ON l.f.feature = m.feature
UNION ALL
SELECT t.id, t.label, 'Genre_' || v.tag AS feature, CAST(11 + v.position AS INTEGER) AS position,
       CASE WHEN list_contains(t.genres_list, v.tag) THEN 1.0 ELSE 0.0 END AS value
FROM feat t, vocab v
