-- Mid-to-large budget popular films with their rating and ROI.
result AS (
  SELECT id, budget, rating, (revenue - budget) / budget AS roi
  FROM popular WHERE budget > 100000 AND budget < 500000000 AND revenue > 10000
)
SELECT * FROM result
