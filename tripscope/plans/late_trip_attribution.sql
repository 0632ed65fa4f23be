-- Zone trips per delivery file and pickup month.
SELECT file_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, CAST(count(*) AS BIGINT) AS n_trips,
       strftime(tpep_pickup_datetime, '%Y-%m') < file_month AS is_late,
       strftime(tpep_pickup_datetime, '%Y-%m') > file_month AS is_ahead
FROM yellow_trips GROUP BY ALL
