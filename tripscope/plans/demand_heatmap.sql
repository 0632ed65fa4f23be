-- Trips and mean total per cluster, weekday (Monday = 0) and hour.
SELECT CAST(((PULocationID % 10) + 10) % 10 AS INTEGER) AS pickup_cluster,
       CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS day_of_week,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_trips,
       avg(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) AS mean_total
FROM yellow_trips GROUP BY ALL
