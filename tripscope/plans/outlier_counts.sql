-- Raw trips above the distance and fare caps, per month.
SELECT file_month, 'trip_distance' AS feature, CAST(count(*) FILTER (WHERE trip_distance > 50) AS BIGINT) AS n
FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'fare_amount', CAST(count(*) FILTER (WHERE fare_amount > 200) AS BIGINT)
FROM legacy_trips GROUP BY file_month
