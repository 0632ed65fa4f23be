-- Every trip once, in the month it took place, with the earliest delivery that held it.
WITH dated AS (SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS trip_month FROM yellow_trips)
SELECT * EXCLUDE (file_month, trip_month), min(file_month) AS file_month, trip_month
FROM dated
WHERE trip_month <= file_month AND trip_month IN (SELECT file_month FROM yellow_trips)
GROUP BY ALL
