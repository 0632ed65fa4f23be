"""Profiling queries over cleaned (or, for quality checks, raw) coordinate trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.functions.timestamps import parse_time_columns
from tripscope.operators import cleaning, profile
from tripscope.sources.tables import legacy_trips, yellow_trips


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_coordinate_trips(legacy_trips(spark, folder))


def _cleaned_parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_time_columns(_cleaned(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of six columns, per month."""
    return profile.describe_numeric(_cleaned(spark, folder))


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of six columns per month, at rank error 0.01."""
    return profile.approx_quantiles(_cleaned(spark, folder))


def exact_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact discrete percentiles of six columns per month."""
    return profile.exact_quantiles(_cleaned(spark, folder))


def top_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent rate codes and passenger counts per month."""
    return profile.top_value_counts(_cleaned(spark, folder))


def out_of_bounds_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with a pickup outside the city box, per month."""
    return profile.out_of_bounds_count(legacy_trips(spark, folder))


def non_positive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with zero or negative fare and distance, per month."""
    return profile.non_positive_counts(legacy_trips(spark, folder))


def null_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Share of NULLs of every column of raw trips, per month."""
    return profile.null_fractions(legacy_trips(spark, folder))


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips above the distance and fare caps, per month."""
    return profile.outlier_counts(legacy_trips(spark, folder))


def fare_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations fare~distance and tip~fare per month, NULL read as 0."""
    return profile.correlations(_cleaned(spark, folder))


def trips_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips per month and pickup hour (a time that does not parse is its own group)."""
    return profile.hourly_counts(_cleaned_parsed(spark, folder)).select("file_month", "pickup_hour", "n_trips")


def mean_fare_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fare of cleaned trips per month and pickup hour."""
    return profile.hourly_counts(_cleaned_parsed(spark, folder)).select("file_month", "pickup_hour", "mean_fare")


def trips_per_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips per month and weekday, Sunday = 1."""
    return profile.weekday_counts(_cleaned_parsed(spark, folder))


def compare_months(spark: SparkSession, folder: str, baseline: str = "2016-02",
                   current: str = "2016-03") -> DataFrame:
    """Mean and sample standard deviation of fare, distance and passengers in two months."""
    return profile.compare_periods(_cleaned(spark, folder), baseline, current)


def numeric_stats_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, min and max of every numeric zone-trip column per month, 0.0 when undefined."""
    return profile.numeric_stats(yellow_trips(spark, folder))


def profile_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The full profile of every cleaned month as one long table of named statistics."""
    from tripscope.jobs import profile_months

    return profile_months(legacy_trips(spark, folder)).as_long_table()


def clean_and_profile_months(spark: SparkSession, folder: str, months=None) -> DataFrame:
    """Load, parse, clean, audit, export and profile each month, then compare the months."""
    from tripscope.jobs import clean_and_profile
    from tripscope.session import work_dir

    return clean_and_profile(legacy_trips(spark, folder), work_dir(spark, "cleaned_months"), months).comparison
