-- The ten most frequent rate codes and passenger counts of cleaned trips, per month.
WITH k AS (SELECT * FROM legacy_trips WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude) AND pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
  AND pickup_latitude BETWEEN 40.49 AND 40.92 AND pickup_longitude BETWEEN -74.27 AND -73.68
  AND fare_amount > 0 AND fare_amount <= 200 AND trip_distance > 0 AND trip_distance <= 50),
u AS (SELECT file_month, 'RateCodeID' AS feature, CAST(RateCodeID AS BIGINT) AS value FROM k UNION ALL
      SELECT file_month, 'passenger_count', CAST(passenger_count AS BIGINT) FROM k),
c AS (SELECT file_month, feature, value, CAST(count(*) AS BIGINT) AS n FROM u GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_month, feature ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT file_month, feature, rank, value, n FROM r WHERE rank <= 10
