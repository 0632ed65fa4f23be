-- Rows per month and first broken cleaning rule.
SELECT file_month,
       CASE WHEN fare_amount IS NULL OR isnan(fare_amount) OR trip_distance IS NULL OR isnan(trip_distance)
                 OR pickup_latitude IS NULL OR isnan(pickup_latitude) OR pickup_longitude IS NULL OR isnan(pickup_longitude)
              THEN 'missing'
            WHEN NOT (pickup_latitude BETWEEN 40.49 AND 40.92 AND pickup_longitude BETWEEN -74.27 AND -73.68) THEN 'outside_box'
            WHEN fare_amount <= 0 OR trip_distance <= 0 THEN 'non_positive'
            WHEN fare_amount > 200 OR trip_distance > 50 THEN 'over_cap'
            ELSE 'kept' END AS reason,
       CAST(count(*) AS BIGINT) AS n_rows
FROM legacy_trips GROUP BY ALL
