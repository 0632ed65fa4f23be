-- Fit on each month, evaluate on the next month present.
WITH rows AS (SELECT * FROM yellow_trips WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
    AND tip_amount IS NOT NULL AND NOT isnan(tip_amount) AND total_amount IS NOT NULL AND NOT isnan(total_amount)),
m AS (SELECT file_month, count(*) AS n, avg(trip_distance) AS m1, avg(fare_amount) AS m2, avg(tip_amount) AS m3, avg(total_amount) AS my,
         var_pop(trip_distance) AS a, covar_pop(trip_distance, fare_amount) AS b, covar_pop(trip_distance, tip_amount) AS c,
         var_pop(fare_amount) AS e, covar_pop(fare_amount, tip_amount) AS f, var_pop(tip_amount) AS i,
         covar_pop(trip_distance, total_amount) AS p, covar_pop(fare_amount, total_amount) AS q,
         covar_pop(tip_amount, total_amount) AS r
  FROM rows GROUP BY file_month),
w AS (SELECT *, (p*(e*i - f*f) - b*(q*i - f*r) + c*(q*f - e*r)) / det AS w1,
            (a*(q*i - f*r) - p*(b*i - f*c) + c*(b*r - q*c)) / det AS w2,
            (a*(e*r - q*f) - b*(b*r - q*c) + p*(b*f - e*c)) / det AS w3
  FROM (SELECT *, a*(e*i - f*f) - b*(b*i - f*c) + c*(b*f - e*c) AS det FROM m) k),
pairs AS (SELECT file_month AS train_month, lead(file_month) OVER (ORDER BY file_month) AS test_month, n AS n_train,
                 w1, w2, w3, my - w1*m1 - w2*m2 - w3*m3 AS b0 FROM w),
s AS (SELECT train_month, test_month, n_train, b0 + w1*trip_distance + w2*fare_amount + w3*tip_amount AS prediction, total_amount
      FROM pairs JOIN rows ON rows.file_month = pairs.test_month),
e AS (SELECT train_month, test_month, n_train, CAST(count(*) AS BIGINT) AS n_test,
             sqrt(avg((prediction - total_amount)^2)) AS rmse,
             CASE WHEN var_pop(total_amount) = 0 THEN NULL ELSE 1 - avg((prediction - total_amount)^2) / var_pop(total_amount) END AS r2,
             avg(abs(prediction - total_amount)) AS mae
      FROM s GROUP BY ALL)
SELECT train_month, test_month, CAST(n_train AS BIGINT) AS n_train, n_test, rmse, r2, mae,
       CASE WHEN r2 < 0.5 THEN 'Degraded' WHEN r2 IS NULL THEN 'Unknown' ELSE 'Healthy' END AS model_health_status,
       coalesce(r2 < 0.5, false) AS requires_retraining
FROM e
