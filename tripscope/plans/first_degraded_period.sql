-- Per model: runs, degraded runs, unknown runs and the first degraded period.
WITH l AS (SELECT run_id, model_name, period, upper(trim(metric)) AS metric, logged_at,
                  CASE WHEN isnan(value) THEN NULL ELSE value END AS v
           FROM model_metrics),
k AS (SELECT * FROM l WHERE metric IN ('RMSE', 'R2', 'MAE')),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, model_name, period, metric
                                   ORDER BY logged_at DESC, v DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY run_id, model_name, period, metric) AS n_logged
      FROM k),
w AS (SELECT * FROM r WHERE rn = 1),
runs AS (SELECT DISTINCT run_id, model_name, period FROM model_metrics),
v AS (SELECT runs.run_id, runs.model_name, runs.period,
             max(v) FILTER (WHERE metric = 'RMSE') AS rmse, max(v) FILTER (WHERE metric = 'R2') AS r2,
             max(v) FILTER (WHERE metric = 'MAE') AS mae
      FROM runs LEFT JOIN w ON runs.run_id = w.run_id AND runs.model_name = w.model_name AND runs.period = w.period
      GROUP BY ALL),
vv AS (SELECT *, CASE WHEN r2 < 0.5 THEN 'Degraded' WHEN r2 IS NULL THEN 'Unknown' ELSE 'Healthy' END AS model_health_status,
              coalesce(r2 < 0.5, false) AS requires_retraining FROM v)
SELECT model_name, CAST(count(*) AS BIGINT) AS n_runs,
       CAST(count(*) FILTER (WHERE model_health_status = 'Degraded') AS BIGINT) AS n_degraded,
       CAST(count(*) FILTER (WHERE r2 IS NULL) AS BIGINT) AS n_unknown,
       min(period) FILTER (WHERE model_health_status = 'Degraded') AS first_degraded_period
FROM vv GROUP BY model_name
