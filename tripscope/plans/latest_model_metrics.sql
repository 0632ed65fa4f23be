-- Latest value of each known metric of each run.
WITH l AS (SELECT run_id, model_name, period, upper(trim(metric)) AS metric, logged_at,
                  CASE WHEN isnan(value) THEN NULL ELSE value END AS v
           FROM model_metrics),
k AS (SELECT * FROM l WHERE metric IN ('RMSE', 'R2', 'MAE')),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, model_name, period, metric
                                   ORDER BY logged_at DESC, v DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY run_id, model_name, period, metric) AS n_logged
      FROM k),
w AS (SELECT * FROM r WHERE rn = 1)
SELECT run_id, model_name, period, metric, v AS value, logged_at, CAST(n_logged AS BIGINT) AS n_logged FROM w
