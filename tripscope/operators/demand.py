"""Demand features and pickup-cluster rankings.

Row features (calendar, cluster, peak flag, row lags of total_amount) serve both training and
scoring. The hourly grid counts trips per cluster and clock hour; its size is set by the date
range and cluster count, not by the data, so windows over it are small.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.functions.calendar import clock_hour, calendar_columns, day_of_week, is_peak_hour, pickup_cluster, pickup_hour
from tripscope.functions.predicates import nan_to_null
from tripscope.operators.lags import full_row_order, row_lags
from tripscope.rules import N_CLUSTERS

DEMAND_KEEP = ("file_month", "tpep_pickup_datetime", "PULocationID", "total_amount")


def with_calendar(df: DataFrame, ts: str = "tpep_pickup_datetime", zone: str = "PULocationID") -> DataFrame:
    """Append hour, day_of_week (Monday = 0), pickup_cluster and is_peak_hour."""
    return df.withColumns(calendar_columns(ts, zone))


def demand_features(df: DataFrame, by: Sequence[str] = ("file_month",), ts: str = "tpep_pickup_datetime",
                    value: str = "total_amount", keep: Sequence[str] = DEMAND_KEEP,
                    fill_value: float | None = None) -> DataFrame:
    """The six demand-model inputs for every row: calendar features and ``lag_1`` and
    ``lag_24`` of ``value`` in pickup order (then every other column) within each group,
    filled with the group's mean. One definition for training and scoring."""
    lagged = row_lags(df, value, full_row_order(df, ts), by=by, fill_value=fill_value,
                      keep=[ts, "PULocationID", *keep])
    return with_calendar(lagged).select(*keep, "hour", "day_of_week", "pickup_cluster", "is_peak_hour",
                                        "lag_1", "lag_24")


def ntz(moment: datetime) -> "F.Column":
    """A ``timestamp_ntz`` literal (wall-clock time, no session-zone conversion)."""
    return F.expr(f"TIMESTAMP_NTZ '{moment:%Y-%m-%d %H:%M:%S}'")


def n_grid_hours(start: datetime, end: datetime) -> int:
    return int((end - start).total_seconds() // 3600) + 1


def hour_grid(spark: SparkSession, start: datetime, end: datetime, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Every clock hour from ``start`` to ``end`` inclusive, for each cluster. Its size is
    set by the parameters, never by the data."""
    return (spark.range(n_clusters).select(F.col("id").cast("int").alias("pickup_cluster"))
            .withColumn("hour_start", F.explode(F.sequence(ntz(start), ntz(end), F.expr("INTERVAL 1 HOUR")))))


def hourly_counts(df: DataFrame, start: datetime, end: datetime, ts: str = "tpep_pickup_datetime",
                  zone: str = "PULocationID") -> DataFrame:
    """Trips per cluster and clock hour within [start, end + 1 hour)."""
    t = F.col(ts)
    upper = ntz(end) + F.expr("INTERVAL 1 HOUR")
    return (df.filter((t >= ntz(start)) & (t < upper))
            .groupBy(pickup_cluster(zone).alias("pickup_cluster"),
                     clock_hour(t).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_trips")))


def hourly_demand_features(df: DataFrame, start: datetime, end: datetime,
                           n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Trip counts on the full (cluster, hour) grid with the counts 1 and 24 hours earlier.

    Hours without trips count 0. Lags before the grid start are the mean count over the whole
    grid. Calendar columns describe ``hour_start``.
    """
    spark = df.sparkSession
    grid = hour_grid(spark, start, end, n_clusters)
    # The counts are at most one row per grid cell; checkpointing them lets the grid join and
    # the grid mean below share one scan of the trips.
    from tripscope.session import checkpoint_root

    checkpoint_root(spark)
    counts = hourly_counts(df, start, end).checkpoint(eager=True)
    full = (grid.join(counts, on=["pickup_cluster", "hour_start"], how="left")
            .withColumn("n_trips", F.coalesce(F.col("n_trips"), F.lit(0)).cast("bigint")))
    w = Window.partitionBy("pickup_cluster").orderBy("hour_start")
    # Mean count over the grid = trips inside the grid / grid cells (one number).
    total = counts.agg(F.sum("n_trips")).first()[0] or 0
    mean_all = F.lit(float(total) / (n_grid_hours(start, end) * n_clusters))
    lagged = full.withColumns({"lag_1": F.lag("n_trips", 1).over(w).cast("double"),
                               "lag_24": F.lag("n_trips", 24).over(w).cast("double"),
                               "_mean": mean_all})
    hour = pickup_hour("hour_start")
    return lagged.select("pickup_cluster", "hour_start", "n_trips",
                         F.coalesce("lag_1", "_mean").alias("lag_1"),
                         F.coalesce("lag_24", "_mean").alias("lag_24"),
                         hour.alias("hour"), day_of_week("hour_start").alias("day_of_week"),
                         is_peak_hour(hour).alias("is_peak_hour"))


def demand_heatmap(df: DataFrame, ts: str = "tpep_pickup_datetime", zone: str = "PULocationID") -> DataFrame:
    """Trips and mean total per cluster, weekday (Monday = 0) and hour that has trips."""
    return (df.groupBy(pickup_cluster(zone).alias("pickup_cluster"), day_of_week(ts).alias("day_of_week"),
                       pickup_hour(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_trips"), F.avg(nan_to_null("total_amount")).alias("mean_total")))


def top_k(df: DataFrame, by: Sequence[str], score: str, key: str, k: int = 3) -> DataFrame:
    """The ``k`` rows with the highest ``score`` per group, ties to the smaller ``key``, with a
    gap-free ``rank``. Planned with a partial group limit before the shuffle."""
    order = [F.desc_nulls_last(score), F.asc(key)]
    if not by:
        # A global top-k: a bounded sort-and-take, then ranks over the k rows kept.
        kept = df.orderBy(*order).limit(k)
        return kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def caught_trips(grid: DataFrame, choices: Mapping[str, str], k: int = 3) -> DataFrame:
    """Per hour of day: all trips, and for each of ``choices`` the trips in the ``k`` clusters that score
    highest in its column in each clock hour, ties to the smaller cluster.

    ``grid`` has one row per cluster and clock hour, with n_trips and hour."""
    def chosen(score: str) -> Column:
        order = Window.partitionBy("hour_start").orderBy(F.desc_nulls_last(score), "pickup_cluster")
        return F.when(F.row_number().over(order) <= k, F.col("n_trips")).otherwise(0)

    caught = grid.select("hour", "n_trips", *[chosen(score).alias(name) for name, score in choices.items()])
    return caught.groupBy("hour").agg(*[F.sum(name).alias(name) for name in ("n_trips", *choices)])


def forecast_hours(recorded: DataFrame, predict: Callable[[DataFrame], DataFrame], start: datetime,
                   hours: int = 24) -> DataFrame:
    """Trips per cluster for the ``hours`` clock hours from ``start`` on, each built on the forecast before.

    ``recorded`` has pickup_cluster, hour_start and n_trips of the day before ``start``. ``predict`` appends
    predicted_trips to feature rows. ``lag_24`` is the recorded count a day earlier, so there are 24 hours at
    most; ``lag_1`` is the recorded count for the first hour, then the forecast for the hour before. Each hour
    has one row per cluster, so the driver passes on a handful of numbers.
    """
    if not 1 <= hours <= 24:
        raise ValueError("forecasts reach from 1 to 24 hours ahead")
    spark, first = recorded.sparkSession, start - timedelta(hours=24)
    day = recorded.where((F.col("hour_start") >= ntz(first)) & (F.col("hour_start") < ntz(start)))
    counts = {(row.hour_start, row.pickup_cluster): float(row.n_trips) for row in day.collect()}
    latest = {cluster: count for (hour, cluster), count in counts.items() if hour == start - timedelta(hours=1)}
    rows = []
    for step in range(hours):
        moment = start + timedelta(hours=step)
        known = [(moment, cluster, before, counts[moment - timedelta(hours=24), cluster]) for cluster, before in latest.items()]
        asked = spark.createDataFrame(known, "hour_start timestamp_ntz, pickup_cluster int, lag_1 double, lag_24 double")
        hour = pickup_hour("hour_start")
        asked = asked.withColumns({"hour": hour, "day_of_week": day_of_week("hour_start"), "is_peak_hour": is_peak_hour(hour)})
        latest = {row.pickup_cluster: row.predicted_trips for row in predict(asked).collect()}
        rows += [(*row, latest[row[1]]) for row in known]
    found = spark.createDataFrame(rows, "hour_start timestamp_ntz, pickup_cluster int, lag_1 double, lag_24 double, predicted_trips double")
    return top_k(found, ["hour_start"], "predicted_trips", "pickup_cluster", len(latest))


def top_clusters_per_hour(df: DataFrame, k: int = 3, ts: str = "tpep_pickup_datetime",
                          zone: str = "PULocationID") -> DataFrame:
    """For each hour of day, the ``k`` clusters with the most trips."""
    counts = (df.groupBy(pickup_hour(ts).alias("hour"), pickup_cluster(zone).alias("pickup_cluster"))
              .agg(F.count(F.lit(1)).alias("n_trips")))
    return top_k(counts, ["hour"], "n_trips", "pickup_cluster", k).select("hour", "rank", "pickup_cluster", "n_trips")


def top_clusters_by_mean_total(df: DataFrame, k: int = 3, by: Sequence[str] = ("file_month",),
                               zone: str = "PULocationID") -> DataFrame:
    """Per group, the ``k`` clusters with the highest mean of non-missing total_amount."""
    means = (df.groupBy(*by, pickup_cluster(zone).alias("pickup_cluster"))
             .agg(F.avg(nan_to_null("total_amount")).alias("mean_total"))
             .filter(F.col("mean_total").isNotNull()))
    return top_k(means, list(by), "mean_total", "pickup_cluster", k).select(*by, "rank", "pickup_cluster", "mean_total")


def cluster_mean_prediction(scored: DataFrame, prediction: str = "predicted_demand") -> DataFrame:
    """Rows and mean prediction per pickup cluster, over all rows."""
    return (scored.filter(F.col("pickup_cluster").isNotNull())
            .groupBy("pickup_cluster").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.avg(prediction).alias("predicted_demand")))


def recommend_clusters(scored: DataFrame, k: int = 3, prediction: str = "predicted_demand") -> DataFrame:
    """The ``k`` clusters with the highest mean prediction, rank 1 best, ties to the smaller
    cluster; fewer when fewer clusters exist."""
    means = cluster_mean_prediction(scored, prediction)
    return top_k(means, [], "predicted_demand", "pickup_cluster", k).select("rank", "pickup_cluster", "predicted_demand")
