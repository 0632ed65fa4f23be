-- Baseline (2024-01) and current (2024-02) means of the model columns and their drift.
WITH rows AS (SELECT * FROM yellow_trips WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
    AND tip_amount IS NOT NULL AND NOT isnan(tip_amount) AND total_amount IS NOT NULL AND NOT isnan(total_amount)),
u AS (SELECT file_month, 'trip_distance' AS feature, trip_distance AS v FROM rows UNION ALL
      SELECT file_month, 'fare_amount', fare_amount FROM rows UNION ALL
      SELECT file_month, 'tip_amount', tip_amount FROM rows UNION ALL
      SELECT file_month, 'total_amount', total_amount FROM rows),
mm AS (SELECT feature, coalesce(avg(v) FILTER (WHERE file_month = '2024-01'), 0.0) AS mean_baseline,
              coalesce(avg(v) FILTER (WHERE file_month = '2024-02'), 0.0) AS mean_current FROM u GROUP BY feature)
SELECT feature, mean_baseline, mean_current,
       CASE WHEN mean_baseline = 0 THEN NULL ELSE (mean_current - mean_baseline) / abs(mean_baseline) END AS rel_change,
       CASE WHEN mean_baseline = 0 THEN mean_current <> 0 ELSE abs(mean_current - mean_baseline) > 0.10 * abs(mean_baseline) END AS drifted
FROM mm
