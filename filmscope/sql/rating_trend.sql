-- Yearly AverageRating mean, deviation band and scaled volume.
stats AS (
  SELECT CAST(trunc(release_year) AS INTEGER) AS release_year, avg(AverageRating) AS mean,
         stddev_samp(AverageRating) AS std, count(AverageRating) AS n
  FROM films GROUP BY 1
)
SELECT release_year, mean, std, n, mean - std AS band_lo, mean + std AS band_hi,
       n / max(n) OVER () * 2 + 4 AS volume_scaled
FROM stats
