-- Share of NULLs of every column of raw coordinate trips, per month.
SELECT file_month, 'VendorID' AS feature, count(*) FILTER (WHERE VendorID IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'tpep_pickup_datetime' AS feature, count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'tpep_dropoff_datetime' AS feature, count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'passenger_count' AS feature, count(*) FILTER (WHERE passenger_count IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'trip_distance' AS feature, count(*) FILTER (WHERE trip_distance IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'pickup_longitude' AS feature, count(*) FILTER (WHERE pickup_longitude IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'pickup_latitude' AS feature, count(*) FILTER (WHERE pickup_latitude IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'RateCodeID' AS feature, count(*) FILTER (WHERE RateCodeID IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'store_and_fwd_flag' AS feature, count(*) FILTER (WHERE store_and_fwd_flag IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'dropoff_longitude' AS feature, count(*) FILTER (WHERE dropoff_longitude IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'dropoff_latitude' AS feature, count(*) FILTER (WHERE dropoff_latitude IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'payment_type' AS feature, count(*) FILTER (WHERE payment_type IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'fare_amount' AS feature, count(*) FILTER (WHERE fare_amount IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'extra' AS feature, count(*) FILTER (WHERE extra IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'mta_tax' AS feature, count(*) FILTER (WHERE mta_tax IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'tip_amount' AS feature, count(*) FILTER (WHERE tip_amount IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'tolls_amount' AS feature, count(*) FILTER (WHERE tolls_amount IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'improvement_surcharge' AS feature, count(*) FILTER (WHERE improvement_surcharge IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'total_amount' AS feature, count(*) FILTER (WHERE total_amount IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
UNION ALL
SELECT file_month, 'file_month' AS feature, count(*) FILTER (WHERE file_month IS NULL) / count(*) AS null_fraction FROM legacy_trips GROUP BY file_month
