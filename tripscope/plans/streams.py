"""Streaming queries, run to completion over the tables present (``availableNow``), with
their results read back from the sink."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripscope.schemas import DEMAND_REQUESTS, LEGACY_TRIPS, MODEL_METRICS, YELLOW_TRIPS
from tripscope.session import work_dir
from tripscope.sources.tables import check_schema, table_path
from tripscope.streaming import jobs


def _paths(spark: SparkSession, folder: str, table: str, schema, name: str) -> jobs.StreamPaths:
    """Stream the table's files: its own folder, or, when the table is a single file beside
    other tables, the shared folder filtered to that file's name."""
    source = table_path(folder, table)
    check_schema(spark.read.parquet(source).schema, schema, source)
    out = work_dir(spark, name)
    if os.path.isfile(source):
        return jobs.StreamPaths(os.path.dirname(source), f"{out}/output", f"{out}/checkpoint",
                                os.path.basename(source))
    return jobs.StreamPaths(source, f"{out}/output", f"{out}/checkpoint")


def stream_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Running trip counts per cluster and clock hour over arriving zone trips."""
    paths = _paths(spark, folder, "yellow_trips", YELLOW_TRIPS, "stream_hourly_demand")
    jobs.hourly_demand_stream(spark, paths, YELLOW_TRIPS)
    return spark.read.parquet(paths.output)


def stream_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Kept zone trips appended exactly once as they arrive."""
    paths = _paths(spark, folder, "yellow_trips", YELLOW_TRIPS, "stream_clean_trips")
    jobs.clean_trips_stream(spark, paths, YELLOW_TRIPS)
    return spark.read.schema(YELLOW_TRIPS).parquet(paths.output)


def stream_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-month kept and removed counts of arriving coordinate trips."""
    paths = _paths(spark, folder, "legacy_trips", LEGACY_TRIPS, "stream_cleaning_audit")
    jobs.cleaning_audit_stream(spark, paths, LEGACY_TRIPS)
    return spark.read.parquet(paths.output)


def stream_model_health(spark: SparkSession, folder: str) -> DataFrame:
    """Current health verdict of every run while evaluation metrics arrive."""
    paths = _paths(spark, folder, "model_metrics", MODEL_METRICS, "stream_model_health")
    jobs.model_health_stream(spark, paths, MODEL_METRICS)
    return spark.read.parquet(paths.output)


def score_request_stream(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Predictions of a saved model for arriving demand requests, one per valid distinct request."""
    paths = _paths(spark, folder, "demand_requests", DEMAND_REQUESTS, "score_request_stream")
    jobs.score_request_stream(spark, paths, DEMAND_REQUESTS, model_path)
    return spark.read.parquet(f"{paths.output}/predictions").select("request_id", "received_at", "predicted_demand")
