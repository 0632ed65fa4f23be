-- Calendar features of every zone trip.
SELECT file_month, tpep_pickup_datetime, PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek,
       CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS day_of_week,
       CAST(((PULocationID % 10) + 10) % 10 AS INTEGER) AS pickup_cluster,
       CAST(CASE WHEN hour(tpep_pickup_datetime) IN (8, 9, 10, 17, 18, 19, 20) THEN 1 ELSE 0 END AS INTEGER) AS is_peak_hour
FROM yellow_trips
