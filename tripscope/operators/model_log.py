"""Reducing an evaluation log to current metric values and model verdicts.

Metric names are normalised (trimmed, upper-cased); the latest value of a metric wins, a
later correction replacing an earlier value. "Latest" is one ``max`` over a struct of
(logged_at, value present, value), so ties on time go to the largest value and NULL ranks
lowest; being a plain aggregate it is partially aggregated before the shuffle and works
unchanged in a streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.predicates import nan_to_null
from tripscope.operators.monitoring import health_status
from tripscope.rules import HEALTH, LOGGED_METRICS, HealthRule

RUN_KEY = ("run_id", "model_name", "period")


def normalised_metric(metric: str = "metric") -> Column:
    """Trimmed, upper-cased metric name when it is a known metric, else NULL."""
    m = F.upper(F.trim(F.col(metric)))
    return F.when(m.isin(*LOGGED_METRICS), m)


def _latest(value: Column, logged_at: Column) -> Column:
    """Struct ordering the winner of a metric group first under ``max``."""
    v = nan_to_null(value)
    return F.struct(logged_at.alias("logged_at"), v.isNotNull().alias("present"), v.alias("value"))


def latest_metrics(log: DataFrame) -> DataFrame:
    """One row per run, model, period and known metric: the winning value, its time and the
    number of rows logged for that group (repeats included)."""
    named = log.withColumn("_metric", normalised_metric()).filter(F.col("_metric").isNotNull())
    agg = (named.groupBy(*RUN_KEY, "_metric")
           .agg(F.max(_latest(F.col("value"), F.col("logged_at"))).alias("_win"),
                F.count(F.lit(1)).alias("n_logged")))
    return agg.select(*RUN_KEY, F.col("_metric").alias("metric"), F.col("_win.value").alias("value"),
                      F.col("_win.logged_at").alias("logged_at"), "n_logged")


def run_metrics(log: DataFrame) -> DataFrame:
    """One row per (run_id, model_name, period) with the winning RMSE, R2 and MAE (NULL if
    never logged) in a single aggregation; runs with only unknown metric names still appear."""
    m = normalised_metric()
    win = {name: F.max(F.when(m == name, _latest(F.col("value"), F.col("logged_at")))) for name in LOGGED_METRICS}
    agg = log.groupBy(*RUN_KEY).agg(*[w.alias(f"_{n}") for n, w in win.items()])
    return agg.select(*RUN_KEY, F.col("_RMSE.value").alias("rmse"), F.col("_R2.value").alias("r2"),
                      F.col("_MAE.value").alias("mae"))


def run_verdicts(log: DataFrame, rule: HealthRule = HEALTH) -> DataFrame:
    """Current metrics of every run with its health verdict."""
    return run_metrics(log).withColumns(health_status("r2", "rmse", rule))


def degradation_by_model(verdicts: DataFrame) -> DataFrame:
    """Per model: runs, degraded runs, runs with unknown R2, and the first degraded period."""
    degraded = F.col("model_health_status") == "Degraded"
    return verdicts.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(degraded).alias("n_degraded"),
        F.count_if(F.col("r2").isNull()).alias("n_unknown"),
        F.min(F.when(degraded, F.col("period"))).alias("first_degraded_period"))
