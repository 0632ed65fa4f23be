-- Optional columns filled with their 2024-01 mean.
WITH m AS (SELECT avg(CAST(passenger_count AS DOUBLE)) AS pc, avg(CAST(RatecodeID AS DOUBLE)) AS rc,
                  avg(CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END) AS cs,
                  avg(CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END) AS af
           FROM yellow_trips WHERE file_month = '2024-01')
SELECT file_month, coalesce(CAST(passenger_count AS DOUBLE), pc) AS passenger_count,
       coalesce(CAST(RatecodeID AS DOUBLE), rc) AS RatecodeID,
       CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN cs ELSE congestion_surcharge END AS congestion_surcharge,
       CASE WHEN Airport_fee IS NULL OR isnan(Airport_fee) THEN af ELSE Airport_fee END AS Airport_fee
FROM yellow_trips, m
