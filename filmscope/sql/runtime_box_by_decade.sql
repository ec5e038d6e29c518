-- Runtime box-plot numbers per decade 1910-2020 over all catalog lines with runtime > 0.
lines AS (
  SELECT id, runtime_num AS v, CAST(floor(year_num / 10) * 10 AS INTEGER) AS decade
  FROM typed WHERE runtime_num > 0 AND year_num IS NOT NULL
),
kept AS (SELECT * FROM lines WHERE decade BETWEEN 1910 AND 2020),
q AS (
  SELECT decade, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM kept GROUP BY decade
),
w AS (
  SELECT q.decade, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lo, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS hi
  FROM kept JOIN q USING (decade) GROUP BY q.decade
)
SELECT decade, n, least(lo, q1) AS whisker_lo, q1, median, q3, greatest(hi, q3) AS whisker_hi FROM q JOIN w USING (decade)
