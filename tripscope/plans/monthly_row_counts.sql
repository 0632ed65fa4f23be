-- Zone trips per monthly file.
SELECT file_month, CAST(count(*) AS BIGINT) AS n_rows FROM yellow_trips GROUP BY file_month
