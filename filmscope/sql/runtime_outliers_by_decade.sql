-- Lines beyond their decade's runtime whiskers.
lines AS (
  SELECT id, runtime_num AS v, CAST(floor(year_num / 10) * 10 AS INTEGER) AS decade
  FROM typed WHERE runtime_num > 0 AND year_num IS NOT NULL
),
kept AS (SELECT * FROM lines WHERE decade BETWEEN 1910 AND 2020),
q AS (
  SELECT decade, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM kept GROUP BY decade
),
w AS (
  SELECT q.decade, least(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)), any_value(q1)) AS wlo,
         greatest(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)), any_value(q3)) AS whi
  FROM kept JOIN q USING (decade) GROUP BY q.decade
)
SELECT id, decade, v AS runtime, CASE WHEN v < wlo THEN 'low' ELSE 'high' END AS side
FROM kept JOIN w USING (decade) WHERE v < wlo OR v > whi
