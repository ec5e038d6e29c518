-- Rating box-plot numbers per power-of-ten budget band of popular films; budgets NULL, NaN or <= 0 left out.
banded AS (
  SELECT id, rating AS v,
    CASE WHEN budget IS NULL OR isnan(budget) OR budget <= 0 THEN NULL
         WHEN budget >= 1e8 THEN '100M+' WHEN budget >= 1e7 THEN '10M-100M' WHEN budget >= 1e6 THEN '1M-10M'
         WHEN budget >= 1e5 THEN '100K-1M' WHEN budget >= 1e4 THEN '10K-100K' ELSE 'under 10K' END AS budget_band
  FROM popular
),
kept AS (SELECT * FROM banded WHERE budget_band IS NOT NULL),
q AS (
  SELECT budget_band, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM kept GROUP BY budget_band
),
w AS (
  SELECT q.budget_band, least(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)), any_value(q1)) AS wlo,
         greatest(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)), any_value(q3)) AS whi
  FROM kept JOIN q USING (budget_band) GROUP BY q.budget_band
),
o AS (
  SELECT budget_band, count(*) FILTER (WHERE v < wlo OR v > whi) AS n_outliers
  FROM kept JOIN w USING (budget_band) GROUP BY budget_band
)
SELECT budget_band,
  CASE budget_band WHEN 'under 10K' THEN 1 WHEN '10K-100K' THEN 2 WHEN '100K-1M' THEN 3 WHEN '1M-10M' THEN 4
                   WHEN '10M-100M' THEN 5 ELSE 6 END AS band_order,
  n, wlo AS whisker_lo, q1, median, q3, whi AS whisker_hi, n_outliers
FROM q JOIN w USING (budget_band) JOIN o USING (budget_band)
