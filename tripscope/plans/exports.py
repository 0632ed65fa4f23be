"""Queries that write trip files: samples, cleaned CSV exports and a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope import jobs
from tripscope.operators.trip_history import TripHistory
from tripscope.schemas import YELLOW_TRIPS
from tripscope.session import work_dir
from tripscope.sources.tables import check_files, legacy_trips, table_path, yellow_trips


def extract_monthly_sample(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The first 1,000 trips of every monthly file, written as CSV and read back."""
    return jobs.extract_sample(yellow_trips(spark, folder), work_dir(spark, "monthly_sample"), n)


def export_cleaned_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned coordinate trips with parsed times, written as CSV per month and read back."""
    return jobs.export_cleaned(legacy_trips(spark, folder), work_dir(spark, "cleaned_csv"))


def ingest_monthly_trips(spark: SparkSession, folder: str, months=None) -> DataFrame:
    """Zone trips written to a table partitioned by month; one summary row per month written.

    Fails before it writes anything if a delivered file has other columns or types than declared.
    """
    check_files(spark, table_path(folder, "yellow_trips"), YELLOW_TRIPS)
    return jobs.ingest_months(yellow_trips(spark, folder), work_dir(spark, "trips_table"), months)


def merge_trip_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip of all monthly deliveries once, in the month it took place; misdated trips are set aside."""
    trips = yellow_trips(spark, folder)
    history = TripHistory(spark, work_dir(spark, "trip_history"), trips.schema)
    history.merge(trips)
    return history.trips()
