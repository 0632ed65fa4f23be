"""Queries that clean trip tables and audit their quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import audits, cleaning, profile
from tripscope.session import work_dir
from tripscope.sources.tables import legacy_trips, yellow_trips


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid coordinate trips: critical values present, pickup in the city box, fare and
    distance positive and within caps. Rows are unchanged; repeats stay."""
    return cleaning.clean_coordinate_trips(legacy_trips(spark, folder))


def clean_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid zone trips: fare and distance present, positive and within caps."""
    return cleaning.clean_zone_trips(yellow_trips(spark, folder))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate trips kept and removed by cleaning, per monthly file."""
    return cleaning.cleaning_audit(legacy_trips(spark, folder))


def parse_timestamps_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: text times that fail to parse and trips that end before they start."""
    return audits.parse_audit(legacy_trips(spark, folder))


def month_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: pickups before (and within 7 days before) or after its month."""
    return audits.month_mismatch(yellow_trips(spark, folder))


def duplicate_trip_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: rows, distinct rows, exact repeats and the largest copy count."""
    return audits.duplicate_audit(yellow_trips(spark, folder))


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: how total_amount differs from fare + tip on complete zone trips."""
    return audits.reconcile_totals(yellow_trips(spark, folder))


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the zone-trip table with position and type; reads no rows."""
    return profile.schema_report(spark, yellow_trips(spark, folder))


def monthly_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One quality line per monthly zone-trip file."""
    return audits.quality_scorecard(yellow_trips(spark, folder))


def monthly_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Zone trips per monthly file, repeats included."""
    return audits.row_counts(yellow_trips(spark, folder))


def quarantine_invalid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Split coordinate trips into a cleaned table and a quarantine table tagged with the
    first broken rule; return rows per month and reason."""
    from tripscope.jobs import quarantine

    out = work_dir(spark, "quarantine")
    return quarantine(legacy_trips(spark, folder), f"{out}/cleaned", f"{out}/quarantine").counts


def zone_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Zone trips per monthly file and first broken cleaning rule (missing, non_positive,
    over_cap) or kept; the counts of a month sum to its rows."""
    from tripscope.functions.predicates import zone_rejection_reason

    tagged = yellow_trips(spark, folder).withColumn("reason", zone_rejection_reason())
    return cleaning.rejection_counts(tagged)


def late_trip_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Zone trips per delivery file and pickup month, flagging late and ahead-of-month rows,
    so late deliveries can be counted in the month they belong to."""
    return audits.pickup_month_attribution(yellow_trips(spark, folder))
