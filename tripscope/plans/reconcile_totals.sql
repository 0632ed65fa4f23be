-- total_amount against fare + tip on complete rows, per monthly file.
WITH g AS (SELECT file_month, total_amount - (fare_amount + tip_amount) AS gap FROM yellow_trips
           WHERE total_amount IS NOT NULL AND NOT isnan(total_amount) AND fare_amount IS NOT NULL
             AND NOT isnan(fare_amount) AND tip_amount IS NOT NULL AND NOT isnan(tip_amount))
SELECT file_month, CAST(count(*) AS BIGINT) AS n_complete, avg(gap) AS mean_gap, min(gap) AS min_gap,
       max(gap) AS max_gap, CAST(count(*) FILTER (WHERE abs(gap) < 0.005) AS BIGINT) AS n_equal
FROM g GROUP BY file_month
