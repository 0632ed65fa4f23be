-- Count, mean, sample standard deviation, min and max of six columns of cleaned trips.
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
  SELECT file_month, 'pickup_latitude', CAST(pickup_latitude AS DOUBLE) FROM k)
SELECT file_month, feature, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM u GROUP BY file_month, feature
