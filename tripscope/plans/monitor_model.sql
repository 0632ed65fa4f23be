-- Error on 2024-02, drift of the four model columns and the verdict.
WITH rows AS (SELECT * FROM yellow_trips WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
    AND tip_amount IS NOT NULL AND NOT isnan(tip_amount) AND total_amount IS NOT NULL AND NOT isnan(total_amount)),
m AS (SELECT * FROM (SELECT file_month, count(*) AS n, avg(trip_distance) AS m1, avg(fare_amount) AS m2, avg(tip_amount) AS m3, avg(total_amount) AS my,
         var_pop(trip_distance) AS a, covar_pop(trip_distance, fare_amount) AS b, covar_pop(trip_distance, tip_amount) AS c,
         var_pop(fare_amount) AS e, covar_pop(fare_amount, tip_amount) AS f, var_pop(tip_amount) AS i,
         covar_pop(trip_distance, total_amount) AS p, covar_pop(fare_amount, total_amount) AS q,
         covar_pop(tip_amount, total_amount) AS r
  FROM rows GROUP BY file_month) WHERE file_month = '2024-01'),
w AS (SELECT *, (p*(e*i - f*f) - b*(q*i - f*r) + c*(q*f - e*r)) / det AS w1,
            (a*(q*i - f*r) - p*(b*i - f*c) + c*(b*r - q*c)) / det AS w2,
            (a*(e*r - q*f) - b*(b*r - q*c) + p*(b*f - e*c)) / det AS w3
  FROM (SELECT *, a*(e*i - f*f) - b*(b*i - f*c) + c*(b*f - e*c) AS det FROM m) k),
s AS (SELECT rows.file_month, trip_distance, fare_amount, tip_amount, total_amount,
             (my - w1*m1 - w2*m2 - w3*m3) + w1*trip_distance + w2*fare_amount + w3*tip_amount AS prediction
      FROM rows, w),
e AS (SELECT sqrt(avg((prediction - total_amount)^2)) AS rmse,
             CASE WHEN var_pop(total_amount) = 0 THEN NULL ELSE 1 - avg((prediction - total_amount)^2) / var_pop(total_amount) END AS r2,
             avg(abs(prediction - total_amount)) AS mae
      FROM s WHERE file_month = '2024-02'),
u AS (SELECT file_month, 'trip_distance' AS feature, trip_distance AS v FROM rows UNION ALL
      SELECT file_month, 'fare_amount', fare_amount FROM rows UNION ALL
      SELECT file_month, 'tip_amount', tip_amount FROM rows UNION ALL
      SELECT file_month, 'total_amount', total_amount FROM rows),
mm AS (SELECT feature, coalesce(avg(v) FILTER (WHERE file_month = '2024-01'), 0.0) AS b,
              coalesce(avg(v) FILTER (WHERE file_month = '2024-02'), 0.0) AS c FROM u GROUP BY feature),
d AS (SELECT feature FROM mm WHERE CASE WHEN b = 0 THEN c <> 0 ELSE abs(c - b) > 0.10 * abs(b) END)
SELECT rmse, r2, mae, (SELECT count(*) > 0 FROM d) AS drift_detected,
       coalesce((SELECT string_agg(feature, ',' ORDER BY feature) FROM d), '') AS drifted_features,
       CASE WHEN r2 < 0.5 THEN 'Degraded' WHEN r2 IS NULL THEN 'Unknown' ELSE 'Healthy' END AS model_health_status,
       coalesce(r2 < 0.5, false) AS requires_retraining
FROM e
