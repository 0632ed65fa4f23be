-- Drift of every numeric column between consecutive monthly files, raw rows.
WITH u AS (
  SELECT file_month, 'VendorID' AS feature, CASE WHEN isnan(CAST(VendorID AS DOUBLE)) THEN NULL ELSE CAST(VendorID AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'passenger_count' AS feature, CASE WHEN isnan(CAST(passenger_count AS DOUBLE)) THEN NULL ELSE CAST(passenger_count AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'trip_distance' AS feature, CASE WHEN isnan(CAST(trip_distance AS DOUBLE)) THEN NULL ELSE CAST(trip_distance AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'RatecodeID' AS feature, CASE WHEN isnan(CAST(RatecodeID AS DOUBLE)) THEN NULL ELSE CAST(RatecodeID AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'PULocationID' AS feature, CASE WHEN isnan(CAST(PULocationID AS DOUBLE)) THEN NULL ELSE CAST(PULocationID AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'DOLocationID' AS feature, CASE WHEN isnan(CAST(DOLocationID AS DOUBLE)) THEN NULL ELSE CAST(DOLocationID AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'payment_type' AS feature, CASE WHEN isnan(CAST(payment_type AS DOUBLE)) THEN NULL ELSE CAST(payment_type AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'fare_amount' AS feature, CASE WHEN isnan(CAST(fare_amount AS DOUBLE)) THEN NULL ELSE CAST(fare_amount AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'extra' AS feature, CASE WHEN isnan(CAST(extra AS DOUBLE)) THEN NULL ELSE CAST(extra AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'mta_tax' AS feature, CASE WHEN isnan(CAST(mta_tax AS DOUBLE)) THEN NULL ELSE CAST(mta_tax AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'tip_amount' AS feature, CASE WHEN isnan(CAST(tip_amount AS DOUBLE)) THEN NULL ELSE CAST(tip_amount AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'tolls_amount' AS feature, CASE WHEN isnan(CAST(tolls_amount AS DOUBLE)) THEN NULL ELSE CAST(tolls_amount AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'improvement_surcharge' AS feature, CASE WHEN isnan(CAST(improvement_surcharge AS DOUBLE)) THEN NULL ELSE CAST(improvement_surcharge AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'total_amount' AS feature, CASE WHEN isnan(CAST(total_amount AS DOUBLE)) THEN NULL ELSE CAST(total_amount AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'congestion_surcharge' AS feature, CASE WHEN isnan(CAST(congestion_surcharge AS DOUBLE)) THEN NULL ELSE CAST(congestion_surcharge AS DOUBLE) END AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'Airport_fee' AS feature, CASE WHEN isnan(CAST(Airport_fee AS DOUBLE)) THEN NULL ELSE CAST(Airport_fee AS DOUBLE) END AS v FROM yellow_trips
),
m AS (SELECT file_month, feature, coalesce(avg(v), 0.0) AS mean FROM u GROUP BY ALL),
p AS (SELECT lag(file_month) OVER (PARTITION BY feature ORDER BY file_month) AS previous_month, file_month AS current_month,
             feature, lag(mean) OVER (PARTITION BY feature ORDER BY file_month) AS mean_previous, mean AS mean_current FROM m)
SELECT previous_month, current_month, feature, mean_previous, mean_current,
       CASE WHEN mean_previous = 0 THEN NULL ELSE (mean_current - mean_previous) / abs(mean_previous) END AS rel_change,
       CASE WHEN mean_previous = 0 THEN mean_current <> 0 ELSE abs(mean_current - mean_previous) > 0.10 * abs(mean_previous) END AS drifted
FROM p WHERE previous_month IS NOT NULL
