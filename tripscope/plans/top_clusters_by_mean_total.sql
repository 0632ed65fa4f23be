-- Per month, the three clusters with the highest mean total.
WITH c AS (SELECT file_month, CAST(((PULocationID % 10) + 10) % 10 AS INTEGER) AS pickup_cluster,
                  avg(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) AS mean_total
           FROM yellow_trips GROUP BY ALL HAVING mean_total IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_month ORDER BY mean_total DESC, pickup_cluster) AS INTEGER) AS rank FROM c)
SELECT file_month, rank, pickup_cluster, mean_total FROM r WHERE rank <= 3
