-- Pickups before or after the calendar month a file is named for.
WITH b AS (SELECT file_month, tpep_pickup_datetime AS t,
                  CAST(file_month || '-01' AS TIMESTAMP) AS s,
                  CAST(file_month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH AS e
           FROM yellow_trips)
SELECT file_month, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE t < s) AS BIGINT) AS n_before,
       CAST(count(*) FILTER (WHERE t >= e) AS BIGINT) AS n_after,
       CAST(count(*) FILTER (WHERE t < s AND t >= s - INTERVAL 7 DAY) AS BIGINT) AS n_before_7d
FROM b GROUP BY file_month
