-- Mean, min and max of every numeric column per month, 0.0 when undefined.
WITH u AS (
  SELECT file_month, 'VendorID' AS feature, CAST(VendorID AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'passenger_count' AS feature, CAST(passenger_count AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'trip_distance' AS feature, CAST(trip_distance AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'RatecodeID' AS feature, CAST(RatecodeID AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'PULocationID' AS feature, CAST(PULocationID AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'DOLocationID' AS feature, CAST(DOLocationID AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'payment_type' AS feature, CAST(payment_type AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'fare_amount' AS feature, CAST(fare_amount AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'extra' AS feature, CAST(extra AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'mta_tax' AS feature, CAST(mta_tax AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'tip_amount' AS feature, CAST(tip_amount AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'tolls_amount' AS feature, CAST(tolls_amount AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'improvement_surcharge' AS feature, CAST(improvement_surcharge AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'total_amount' AS feature, CAST(total_amount AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'congestion_surcharge' AS feature, CAST(congestion_surcharge AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT file_month, 'Airport_fee' AS feature, CAST(Airport_fee AS DOUBLE) AS v FROM yellow_trips
)
SELECT file_month, feature, coalesce(avg(v), 0.0) AS mean, coalesce(min(v), 0.0) AS min, coalesce(max(v), 0.0) AS max
FROM u GROUP BY file_month, feature
