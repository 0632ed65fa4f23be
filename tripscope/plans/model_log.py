"""Queries over the evaluation log of models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators import model_log
from tripscope.sources.tables import model_metrics


def latest_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The latest value of each known metric of each run, names normalised."""
    return model_log.latest_metrics(model_metrics(spark, folder))


def validate_model_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's current metrics and its health verdict."""
    return model_log.run_verdicts(model_metrics(spark, folder))


def first_degraded_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: runs, degraded runs, unknown runs and the first degraded period."""
    return model_log.degradation_by_model(model_log.run_verdicts(model_metrics(spark, folder)))
