-- Per month: least-squares coefficients by Cramer's rule on population covariances.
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
  FROM (SELECT *, a*(e*i - f*f) - b*(b*i - f*c) + c*(b*f - e*c) AS det FROM m) k)
SELECT file_month, 'trip_distance' AS term, w1 AS coefficient FROM w UNION ALL
SELECT file_month, 'fare_amount', w2 FROM w UNION ALL
SELECT file_month, 'tip_amount', w3 FROM w UNION ALL
SELECT file_month, 'intercept', my - w1*m1 - w2*m2 - w3*m3 FROM w
