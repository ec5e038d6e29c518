-- Exact yearly medians of budget, revenue and ROI of films with real finances; ROI smoothed.
lines AS (
  SELECT CAST(trunc(release_year) AS INTEGER) AS release_year, budget, revenue, (revenue - budget) / budget AS roi
  FROM films WHERE budget > 10000 AND revenue > 10000
),
med AS (
  SELECT release_year, quantile_cont(budget, 0.5) AS median_budget, quantile_cont(revenue, 0.5) AS median_revenue,
         quantile_cont(roi, 0.5) AS median_roi
  FROM lines GROUP BY 1
)
SELECT release_year, median_budget, median_revenue, median_roi,
  CASE WHEN count(median_roi) OVER w = 5 THEN avg(median_roi) OVER w END AS roi_trend_5
FROM med WINDOW w AS (ORDER BY release_year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
