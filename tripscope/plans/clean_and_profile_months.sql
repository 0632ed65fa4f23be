-- Per month and feature: rows, kept rows, and mean and sample standard deviation over kept rows.
WITH t AS (SELECT *, (fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude) AND pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
  AND pickup_latitude BETWEEN 40.49 AND 40.92 AND pickup_longitude BETWEEN -74.27 AND -73.68
  AND fare_amount > 0 AND fare_amount <= 200 AND trip_distance > 0 AND trip_distance <= 50) AS kept FROM legacy_trips),
u AS (SELECT file_month, kept, 'fare_amount' AS feature, CAST(fare_amount AS DOUBLE) AS v FROM t UNION ALL
      SELECT file_month, kept, 'trip_distance', CAST(trip_distance AS DOUBLE) FROM t UNION ALL
      SELECT file_month, kept, 'passenger_count', CAST(passenger_count AS DOUBLE) FROM t)
SELECT file_month, feature, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS n_kept,
       avg(v) FILTER (WHERE kept) AS mean, stddev_samp(v) FILTER (WHERE kept) AS stddev
FROM u GROUP BY file_month, feature
