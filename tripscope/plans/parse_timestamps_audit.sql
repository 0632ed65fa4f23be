-- Unparseable times and trips ending before they start, per month.
WITH p AS (SELECT file_month, CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(tpep_pickup_datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS p_on, CASE WHEN regexp_full_match(tpep_dropoff_datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(tpep_dropoff_datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS p_off FROM legacy_trips)
SELECT file_month, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE p_on IS NULL) AS BIGINT) AS n_bad_pickup,
       CAST(count(*) FILTER (WHERE p_off IS NULL) AS BIGINT) AS n_bad_dropoff,
       CAST(count(*) FILTER (WHERE p_off < p_on) AS BIGINT) AS n_ends_before_start
FROM p GROUP BY file_month
