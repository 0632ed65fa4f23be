-- The six demand-model features of every zone trip.
WITH t AS (SELECT *, CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS v FROM yellow_trips),
l AS (SELECT *, lag(v, 1) OVER w AS l1, lag(v, 24) OVER w AS l24,
             avg(v) OVER (PARTITION BY file_month) AS mv
      FROM t WINDOW w AS (PARTITION BY file_month ORDER BY tpep_pickup_datetime ASC NULLS FIRST, VendorID ASC NULLS FIRST, tpep_dropoff_datetime ASC NULLS FIRST, passenger_count ASC NULLS FIRST, trip_distance ASC NULLS FIRST, RatecodeID ASC NULLS FIRST, store_and_fwd_flag ASC NULLS FIRST, PULocationID ASC NULLS FIRST, DOLocationID ASC NULLS FIRST, payment_type ASC NULLS FIRST, fare_amount ASC NULLS FIRST, extra ASC NULLS FIRST, mta_tax ASC NULLS FIRST, tip_amount ASC NULLS FIRST, tolls_amount ASC NULLS FIRST, improvement_surcharge ASC NULLS FIRST, total_amount ASC NULLS FIRST, congestion_surcharge ASC NULLS FIRST, Airport_fee ASC NULLS FIRST))
SELECT file_month, tpep_pickup_datetime, PULocationID, total_amount, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS day_of_week,
       CAST(((PULocationID % 10) + 10) % 10 AS INTEGER) AS pickup_cluster,
       CAST(CASE WHEN hour(tpep_pickup_datetime) IN (8, 9, 10, 17, 18, 19, 20) THEN 1 ELSE 0 END AS INTEGER) AS is_peak_hour,
       coalesce(l1, mv) AS lag_1, coalesce(l24, mv) AS lag_24
FROM l
