-- Cleaned coordinate trips with both times parsed.
SELECT VendorID, CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(tpep_pickup_datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS tpep_pickup_datetime, CASE WHEN regexp_full_match(tpep_dropoff_datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(tpep_dropoff_datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS tpep_dropoff_datetime, passenger_count, trip_distance,
       pickup_longitude, pickup_latitude, RateCodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, file_month
FROM legacy_trips WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude) AND pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
  AND pickup_latitude BETWEEN 40.49 AND 40.92 AND pickup_longitude BETWEEN -74.27 AND -73.68
  AND fare_amount > 0 AND fare_amount <= 200 AND trip_distance > 0 AND trip_distance <= 50
