-- Discrete percentiles: the smallest value with at least prob * n values at or below it.
WITH k AS (SELECT * FROM legacy_trips WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude) AND pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
  AND pickup_latitude BETWEEN 40.49 AND 40.92 AND pickup_longitude BETWEEN -74.27 AND -73.68
  AND fare_amount > 0 AND fare_amount <= 200 AND trip_distance > 0 AND trip_distance <= 50),
u AS (
  SELECT file_month, 'fare_amount' AS feature, CAST(fare_amount AS DOUBLE) AS v FROM k UNION ALL
  SELECT file_month, 'trip_distance', CAST(trip_distance AS DOUBLE) FROM k UNION ALL
  SELECT file_month, 'passenger_count', CAST(passenger_count AS DOUBLE) FROM k UNION ALL
  SELECT file_month, 'RateCodeID', CAST(RateCodeID AS DOUBLE) FROM k UNION ALL
  SELECT file_month, 'pickup_longitude', CAST(pickup_longitude AS DOUBLE) FROM k UNION ALL
  SELECT file_month, 'pickup_latitude', CAST(pickup_latitude AS DOUBLE) FROM k),
c AS (SELECT file_month, feature, v, count(*) AS k FROM u WHERE v IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(k) OVER (PARTITION BY file_month, feature ORDER BY v) AS cum,
             sum(k) OVER (PARTITION BY file_month, feature) AS n FROM c),
p AS (SELECT unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[]) AS prob)
SELECT file_month, feature, prob, min(v) AS value FROM r, p WHERE cum >= prob * n GROUP BY ALL
