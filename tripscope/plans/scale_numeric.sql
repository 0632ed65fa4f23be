-- Distance, fare and tip divided by their 2024-01 sample standard deviations (0.0 when zero).
WITH rows AS (SELECT * FROM yellow_trips
              WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND fare_amount IS NOT NULL
                AND NOT isnan(fare_amount) AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)),
s AS (SELECT stddev_samp(trip_distance) AS sd, stddev_samp(fare_amount) AS sf, stddev_samp(tip_amount) AS st
      FROM rows WHERE file_month = '2024-01')
SELECT file_month, CASE WHEN sd = 0 THEN 0.0 ELSE trip_distance / sd END AS trip_distance_scaled,
       CASE WHEN sf = 0 THEN 0.0 ELSE fare_amount / sf END AS fare_amount_scaled,
       CASE WHEN st = 0 THEN 0.0 ELSE tip_amount / st END AS tip_amount_scaled
FROM rows, s
