-- One quality line per monthly zone-trip file.
WITH d AS (SELECT file_month, CAST(count(*) AS BIGINT) AS n_distinct FROM (SELECT DISTINCT * FROM yellow_trips) GROUP BY file_month),
q AS (SELECT file_month, CAST(count(*) AS BIGINT) AS n_rows,
             CAST(count(*) FILTER (WHERE tpep_pickup_datetime < CAST(file_month || '-01' AS TIMESTAMP)
                   OR tpep_pickup_datetime >= CAST(file_month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH) AS BIGINT) AS n_outside_month,
             CAST(count(*) FILTER (WHERE NOT (fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND fare_amount > 0 AND fare_amount <= 200 AND trip_distance > 0 AND trip_distance <= 50)) AS BIGINT) AS n_removed,
             CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS n_no_passenger_count,
             CAST(count(*) FILTER (WHERE NOT (tpep_dropoff_datetime > tpep_pickup_datetime)) AS BIGINT) AS n_end_not_after_start
      FROM yellow_trips GROUP BY file_month)
SELECT q.file_month, n_rows, n_rows - n_distinct AS n_repeated, n_outside_month, n_removed, n_no_passenger_count,
       n_end_not_after_start
FROM q JOIN d USING (file_month)
