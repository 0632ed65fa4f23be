-- The three clusters with the most trips for each hour of day.
WITH c AS (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
                  CAST(((PULocationID % 10) + 10) % 10 AS INTEGER) AS pickup_cluster, CAST(count(*) AS BIGINT) AS n_trips
           FROM yellow_trips GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY n_trips DESC, pickup_cluster) AS INTEGER) AS rank FROM c)
SELECT hour, rank, pickup_cluster, n_trips FROM r WHERE rank <= 3
