-- Rows and pickup range of every month written.
SELECT file_month, CAST(count(*) AS BIGINT) AS n_rows, min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup
FROM yellow_trips GROUP BY file_month
