-- Trips per cluster and clock hour on the first-quarter 2024 grid, with 1- and 24-hour lags.
WITH g AS (SELECT c AS pickup_cluster, h AS hour_start
           FROM range(0, 10) t(c), (SELECT unnest(range(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-04-01 00:00:00', INTERVAL 1 HOUR)) AS h) s),
n AS (SELECT CAST(((PULocationID % 10) + 10) % 10 AS BIGINT) AS pickup_cluster, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
             count(*) AS k
      FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'
      GROUP BY ALL),
f AS (SELECT g.pickup_cluster, g.hour_start, CAST(coalesce(n.k, 0) AS BIGINT) AS n_trips
      FROM g LEFT JOIN n ON g.pickup_cluster = n.pickup_cluster AND g.hour_start = n.hour_start),
l AS (SELECT *, lag(n_trips, 1) OVER w AS l1, lag(n_trips, 24) OVER w AS l24, avg(n_trips) OVER () AS m
      FROM f WINDOW w AS (PARTITION BY pickup_cluster ORDER BY hour_start))
SELECT CAST(pickup_cluster AS INTEGER) AS pickup_cluster, hour_start, n_trips,
       CAST(coalesce(l1, m) AS DOUBLE) AS lag_1, CAST(coalesce(l24, m) AS DOUBLE) AS lag_24,
       CAST(hour(hour_start) AS INTEGER) AS hour, CAST(isodow(hour_start) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN hour(hour_start) IN (8, 9, 10, 17, 18, 19, 20) THEN 1 ELSE 0 END AS INTEGER) AS is_peak_hour
FROM l
