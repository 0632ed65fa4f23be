-- Error of the 2024-01 model in each month, by slices of five dimensions.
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
s AS (SELECT rows.*,
             (my - w1*m1 - w2*m2 - w3*m3) + w1*trip_distance + w2*fare_amount + w3*tip_amount AS prediction
      FROM rows, w)
, e AS (SELECT *, prediction - total_amount AS error FROM s),
d AS (SELECT file_month, error, 'hour' AS dimension, CAST(hour(tpep_pickup_datetime) AS DOUBLE) AS slice FROM e UNION ALL
      SELECT file_month, error, 'pickup_cluster', CAST(PULocationID % 10 AS DOUBLE) FROM e UNION ALL
      SELECT file_month, error, 'payment_type', CAST(payment_type AS DOUBLE) FROM e UNION ALL
      SELECT file_month, error, 'RatecodeID', CAST(RatecodeID AS DOUBLE) FROM e UNION ALL
      SELECT file_month, error, 'miles', floor(trip_distance) FROM e),
g AS (SELECT file_month, dimension, slice, count(*) AS n_rows, avg(error) AS bias, sqrt(avg(error^2)) AS rmse, sum(error^2) AS squares
      FROM d GROUP BY ALL)
SELECT file_month, dimension, slice, n_rows, bias, rmse,
       squares / nullif(sum(squares) OVER (PARTITION BY file_month, dimension), 0) AS error_share
FROM g
