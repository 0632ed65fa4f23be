-- Pearson correlations of cleaned trips per month, NULL read as 0; NULL when a side is constant.
WITH k AS (SELECT file_month, coalesce(fare_amount, 0) AS fare, coalesce(trip_distance, 0) AS dist,
                  coalesce(tip_amount, 0) AS tip FROM legacy_trips WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude) AND pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
  AND pickup_latitude BETWEEN 40.49 AND 40.92 AND pickup_longitude BETWEEN -74.27 AND -73.68
  AND fare_amount > 0 AND fare_amount <= 200 AND trip_distance > 0 AND trip_distance <= 50)
SELECT file_month, 'fare_amount' AS x, 'trip_distance' AS y,
       CASE WHEN var_pop(fare) = 0 OR var_pop(dist) = 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, covar_pop(fare, dist) / sqrt(var_pop(fare) * var_pop(dist)))) END AS corr
FROM k GROUP BY file_month
UNION ALL
SELECT file_month, 'tip_amount', 'fare_amount',
       CASE WHEN var_pop(tip) = 0 OR var_pop(fare) = 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, covar_pop(tip, fare) / sqrt(var_pop(tip) * var_pop(fare)))) END
FROM k GROUP BY file_month
