-- The first 1,000 trips of every monthly file in pickup order, then every other column.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY file_month ORDER BY tpep_pickup_datetime ASC NULLS FIRST, VendorID ASC NULLS FIRST, tpep_dropoff_datetime ASC NULLS FIRST, passenger_count ASC NULLS FIRST, trip_distance ASC NULLS FIRST, RatecodeID ASC NULLS FIRST, store_and_fwd_flag ASC NULLS FIRST, PULocationID ASC NULLS FIRST, DOLocationID ASC NULLS FIRST, payment_type ASC NULLS FIRST, fare_amount ASC NULLS FIRST, extra ASC NULLS FIRST, mta_tax ASC NULLS FIRST, tip_amount ASC NULLS FIRST, tolls_amount ASC NULLS FIRST, improvement_surcharge ASC NULLS FIRST, total_amount ASC NULLS FIRST, congestion_surcharge ASC NULLS FIRST, Airport_fee ASC NULLS FIRST) AS rn FROM yellow_trips)
WHERE rn <= 1000
