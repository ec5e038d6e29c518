-- Rating box-plot numbers per overview tone band of popular films.
toned AS (
  SELECT id, rating AS v,
    CASE WHEN overview_sentiment > -1 AND overview_sentiment <= -0.1 THEN 'Negative (Dark/Serious)'
         WHEN overview_sentiment > -0.1 AND overview_sentiment <= 0.1 THEN 'Neutral'
         WHEN overview_sentiment > 0.1 AND overview_sentiment <= 1 THEN 'Positive (Light/Happy)' END AS tone
  FROM popular
),
kept AS (SELECT * FROM toned WHERE tone IS NOT NULL),
q AS (
  SELECT tone, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM kept GROUP BY tone
),
w AS (
  SELECT q.tone, least(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)), any_value(q1)) AS wlo,
         greatest(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)), any_value(q3)) AS whi
  FROM kept JOIN q USING (tone) GROUP BY q.tone
),
o AS (
  SELECT tone, count(*) FILTER (WHERE v < wlo OR v > whi) AS n_outliers FROM kept JOIN w USING (tone) GROUP BY tone
)
SELECT tone,
  CASE tone WHEN 'Negative (Dark/Serious)' THEN 1 WHEN 'Neutral' THEN 2 ELSE 3 END AS tone_order,
  n, wlo AS whisker_lo, q1, median, q3, whi AS whisker_hi, n_outliers
FROM q JOIN w USING (tone) JOIN o USING (tone)
