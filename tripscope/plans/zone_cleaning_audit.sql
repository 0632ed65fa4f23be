-- Zone trips per monthly file and first broken cleaning rule.
SELECT file_month,
       CASE WHEN fare_amount IS NULL OR isnan(fare_amount) OR trip_distance IS NULL OR isnan(trip_distance) THEN 'missing'
            WHEN fare_amount <= 0 OR trip_distance <= 0 THEN 'non_positive'
            WHEN fare_amount > 200 OR trip_distance > 50 THEN 'over_cap'
            ELSE 'kept' END AS reason,
       CAST(count(*) AS BIGINT) AS n_rows
FROM yellow_trips GROUP BY ALL
