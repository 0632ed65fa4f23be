-- Raw trips with a pickup outside the city box, per month.
SELECT file_month,
       CAST(count(*) FILTER (WHERE pickup_latitude < 40.49 OR pickup_latitude > 40.92
                             OR pickup_longitude < -74.27 OR pickup_longitude > -73.68) AS BIGINT) AS n_outside,
       CAST(count(*) AS BIGINT) AS n_rows
FROM legacy_trips GROUP BY file_month
