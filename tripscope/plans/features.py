"""Feature queries: calendar and lag features, hourly demand, rankings and preprocessing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import calendar_columns, pickup_dayofweek, pickup_hour
from tripscope.operators import demand, preprocessing
from tripscope.operators.cleaning import clean_coordinate_trips, clean_zone_trips
from tripscope.functions.predicates import complete_cases
from tripscope.operators.lags import full_row_order, row_lags as add_row_lags
from tripscope.operators.pickup_clusters import cluster_trips
from tripscope.rules import LINEAR_FEATURES
from tripscope.session import work_dir
from tripscope.sources.tables import legacy_trips, yellow_trips

GRID_START = datetime(2024, 1, 1, 0, 0)
GRID_END = datetime(2024, 3, 31, 23, 0)
BASELINE_MONTH = "2024-01"
LEGACY_BASELINE_MONTH = "2016-02"


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup hour, both weekday numberings, pickup cluster and peak flag for every zone trip."""
    df = yellow_trips(spark, folder)
    cal = calendar_columns()
    return df.select("file_month", "tpep_pickup_datetime", "PULocationID", cal["hour"].alias("hour"),
                     pickup_dayofweek().alias("pickup_dayofweek"), cal["day_of_week"].alias("day_of_week"),
                     cal["pickup_cluster"].alias("pickup_cluster"), cal["is_peak_hour"].alias("is_peak_hour"))


def row_lags(spark: SparkSession, folder: str) -> DataFrame:
    """total_amount one and 24 trips earlier within each monthly file, gaps filled with the
    month's mean total."""
    df = yellow_trips(spark, folder)
    lagged = add_row_lags(df, "total_amount", full_row_order(df, "tpep_pickup_datetime"), by=["file_month"])
    return lagged.select("file_month", "tpep_pickup_datetime", "PULocationID", "total_amount", "lag_1", "lag_24")


def demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """The six demand-model features for every zone trip of every month."""
    return demand.demand_features(yellow_trips(spark, folder))


def hourly_demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per cluster and clock hour over the first quarter of 2024, with 1- and 24-hour lags."""
    return demand.hourly_demand_features(yellow_trips(spark, folder), GRID_START, GRID_END)


def demand_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean total per cluster, weekday and hour over all zone trips."""
    return demand.demand_heatmap(yellow_trips(spark, folder))


def top_clusters_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """For each hour of day, the three clusters with the most zone trips."""
    return demand.top_clusters_per_hour(yellow_trips(spark, folder))


def top_clusters_by_mean_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the three clusters with the highest actual mean total."""
    return demand.top_clusters_by_mean_total(yellow_trips(spark, folder))


def learn_pickup_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Ten pickup clusters learnt from where cleaned coordinate trips start, with their trips and mean total."""
    return cluster_trips(clean_coordinate_trips(legacy_trips(spark, folder)), work_dir(spark, "pickup_clusters")).report


def fare_quantiles_by_hour(spark: SparkSession, folder: str, rel_error: float = 0.01) -> DataFrame:
    """Approximate median and 95th percentile of fare per pickup hour of cleaned zone trips."""
    probs = [0.5, 0.95]
    cleaned = clean_zone_trips(yellow_trips(spark, folder))
    accuracy = max(1, int(round(1.0 / rel_error)))
    agg = (cleaned.groupBy(pickup_hour().alias("hour"))
           .agg(F.percentile_approx("fare_amount", probs, accuracy).alias("q"), F.count(F.lit(1)).alias("n_trips")))
    return agg.select("hour", F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("prob"),
                                                    F.col("q").alias("fare"))), "n_trips")


def plan_features(spark: SparkSession, folder: str, month: str = BASELINE_MONTH) -> DataFrame:
    """Feature plan for the baseline month: drop, impute, scale or encode each column."""
    df = yellow_trips(spark, folder).filter(F.col("file_month") == month)
    return preprocessing.plan_table(spark, preprocessing.propose_plan(df, "total_amount"))


IMPUTED = ("passenger_count", "RatecodeID", "congestion_surcharge", "Airport_fee")


def impute_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Optional counts, rate codes and surcharges filled with their baseline-month mean."""
    df = yellow_trips(spark, folder)
    base = df.filter(F.col("file_month") == BASELINE_MONTH)
    return preprocessing.impute_mean(base, df, IMPUTED).select("file_month", *IMPUTED)


def encode_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Index of every distinct store-and-forward flag, by baseline-month frequency."""
    df = legacy_trips(spark, folder).select("file_month", "store_and_fwd_flag")
    base = df.filter(F.col("file_month") == LEGACY_BASELINE_MONTH)
    values = df.select("store_and_fwd_flag").distinct()
    return preprocessing.index_strings(base, values, "store_and_fwd_flag", "flag_index")


def scale_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, fare and tip of zone trips divided by their baseline standard deviations."""
    rows = yellow_trips(spark, folder).filter(complete_cases(LINEAR_FEATURES))
    base = rows.filter(F.col("file_month") == BASELINE_MONTH)
    out = preprocessing.scale_by_std(base, rows, LINEAR_FEATURES)
    return out.select("file_month", *[f"{c}_scaled" for c in LINEAR_FEATURES])


def apply_feature_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the proposed plan on the baseline month and apply it to every month: the label,
    the scaled numeric features and the encoded text features of every trip."""
    df = yellow_trips(spark, folder)
    base = df.filter(F.col("file_month") == BASELINE_MONTH)
    steps = preprocessing.propose_plan(base, "total_amount")
    _, out = preprocessing.apply_plan(base, df, steps, keep=["file_month", "total_amount"])
    return out

