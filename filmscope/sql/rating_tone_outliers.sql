-- Popular films whose rating lies beyond their tone band's whiskers.
toned AS (
  SELECT id, rating AS v,
    CASE WHEN overview_sentiment > -1 AND overview_sentiment <= -0.1 THEN 'Negative (Dark/Serious)'
         WHEN overview_sentiment > -0.1 AND overview_sentiment <= 0.1 THEN 'Neutral'
         WHEN overview_sentiment > 0.1 AND overview_sentiment <= 1 THEN 'Positive (Light/Happy)' END AS tone
  FROM popular
),
kept AS (SELECT * FROM toned WHERE tone IS NOT NULL),
q AS (SELECT tone, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM kept GROUP BY tone),
w AS (
  SELECT q.tone, least(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)), any_value(q1)) AS wlo,
         greatest(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)), any_value(q3)) AS whi
  FROM kept JOIN q USING (tone) GROUP BY q.tone
)
SELECT id, tone, v AS rating, CASE WHEN v < wlo THEN 'low' ELSE 'high' END AS side
FROM kept JOIN w USING (tone) WHERE v < wlo OR v > whi
