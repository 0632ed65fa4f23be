-- Trips per cluster and clock hour.
SELECT CAST(((PULocationID % 10) + 10) % 10 AS INTEGER) AS pickup_cluster, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
       CAST(count(*) AS BIGINT) AS n_trips
FROM yellow_trips GROUP BY ALL
