-- Valid coordinate trips, every column unchanged.
SELECT * FROM legacy_trips
WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude) AND pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
  AND pickup_latitude BETWEEN 40.49 AND 40.92 AND pickup_longitude BETWEEN -74.27 AND -73.68
  AND fare_amount > 0 AND fare_amount <= 200 AND trip_distance > 0 AND trip_distance <= 50
