-- Exact repeats per monthly file.
SELECT file_month, CAST(sum(k) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(sum(k) - count(*) AS BIGINT) AS n_repeated, CAST(max(k) AS BIGINT) AS max_copies
FROM (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
             store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
             tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, file_month,
             count(*) AS k
      FROM yellow_trips GROUP BY ALL) d
GROUP BY file_month
