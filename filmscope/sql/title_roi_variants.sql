-- The three ROI rules side by side per film.
result AS (
  SELECT id, budget, revenue,
    CASE WHEN budget > 10000 AND revenue > 10000 THEN (revenue - budget) / budget END AS roi_trend,
    CASE WHEN budget > 100000 AND budget < 500000000 AND revenue > 10000 THEN (revenue - budget) / budget END AS roi_points,
    CASE WHEN budget > 1000 THEN (revenue - budget) / budget ELSE 0.0 END AS roi_model
  FROM films
)
SELECT * FROM result
