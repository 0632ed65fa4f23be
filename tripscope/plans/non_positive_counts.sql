-- Raw trips with a non-positive fare or distance, per month.
SELECT file_month, 'fare_amount' AS feature, CAST(count(*) FILTER (WHERE fare_amount <= 0) AS BIGINT) AS n
FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'trip_distance', CAST(count(*) FILTER (WHERE trip_distance <= 0) AS BIGINT)
FROM legacy_trips GROUP BY file_month
