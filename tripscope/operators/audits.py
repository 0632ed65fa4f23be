"""Data-quality audits of monthly trip files.

Each audit is one grouped aggregation over the raw rows: partial aggregation runs before the
shuffle, so only one small row per month and task crosses the network whatever the size or
skew of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.predicates import complete_cases, zone_trip_kept
from tripscope.functions.timestamps import parse_trip_time
from tripscope.rules import CAPS, Caps


def _n() -> Column:
    return F.count(F.lit(1))


def month_bounds(file_month: str | Column = "file_month") -> tuple[Column, Column]:
    """First instant of the month a ``YYYY-MM`` label names, and of the month after it."""
    label = F.col(file_month) if isinstance(file_month, str) else file_month
    start = F.to_timestamp_ntz(F.concat(label, F.lit("-01 00:00:00")))
    return start, F.add_months(start.cast("date"), 1).cast("timestamp_ntz")


def row_counts(df: DataFrame, by=("file_month",)) -> DataFrame:
    """Rows per group, repeats included."""
    return df.groupBy(*by).agg(_n().alias("n_rows"))


def parse_audit(df: DataFrame, by=("file_month",), pickup="tpep_pickup_datetime",
                dropoff="tpep_dropoff_datetime") -> DataFrame:
    """Times that fail to parse, and trips ending before they start, per group."""
    p, d = parse_trip_time(pickup), parse_trip_time(dropoff)
    return df.groupBy(*by).agg(
        _n().alias("n_rows"),
        F.count_if(p.isNull()).alias("n_bad_pickup"),
        F.count_if(d.isNull()).alias("n_bad_dropoff"),
        F.count_if(d < p).alias("n_ends_before_start"),
    )


def month_mismatch(df: DataFrame, ts="tpep_pickup_datetime", month="file_month",
                   grace_days: int = 7) -> DataFrame:
    """Pickups before or after the calendar month their file is named for.

    ``n_before_grace`` is the part of ``n_before`` within ``grace_days`` of the month start:
    late deliveries rather than misdated records.
    """
    start, end = month_bounds(month)
    t = F.col(ts)
    return df.groupBy(month).agg(
        _n().alias("n_rows"),
        F.count_if(t < start).alias("n_before"),
        F.count_if(t >= end).alias("n_after"),
        F.count_if((t < start) & (t >= start - F.expr(f"INTERVAL {grace_days} DAYS"))).alias("n_before_7d"),
    )


def duplicate_audit(df: DataFrame, by=("file_month",)) -> DataFrame:
    """Exact repeats per group: rows, distinct rows, repeats and the largest copy count.

    Rows are compared on every column with NULL equal to NULL. The first aggregation
    collapses copies (partial aggregation merges a hot group of copies before the shuffle);
    the second reduces one row per distinct row to one row per group.
    """
    copies = df.groupBy(*df.columns).agg(_n().alias("_copies"))
    return (copies.groupBy(*by)
            .agg(F.sum("_copies").alias("n_rows"), _n().alias("n_distinct"),
                 F.max("_copies").alias("max_copies"))
            .select(*by, "n_rows", "n_distinct",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"), "max_copies"))


def reconcile_totals(df: DataFrame, by=("file_month",), tolerance: float = 0.005) -> DataFrame:
    """How far total_amount strays from fare + tip on complete rows, per group."""
    gap = F.col("total_amount") - (F.col("fare_amount") + F.col("tip_amount"))
    return (df.filter(complete_cases(["total_amount", "fare_amount", "tip_amount"]))
            .groupBy(*by).agg(
                _n().alias("n_complete"), F.avg(gap).alias("mean_gap"),
                F.min(gap).alias("min_gap"), F.max(gap).alias("max_gap"),
                F.count_if(F.abs(gap) < tolerance).alias("n_equal")))


def quality_scorecard(df: DataFrame, caps: Caps = CAPS) -> DataFrame:
    """One quality line per monthly zone-trip file.

    Repeats need distinct rows, so the plan first collapses copies (keeping their count) and
    then computes every other measure from the collapsed rows weighted by copy count: a
    single scan and two small aggregations.
    """
    copies = df.groupBy(*df.columns).agg(_n().alias("_copies"))
    w = F.col("_copies")
    start, end = month_bounds("file_month")
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, w).otherwise(0))

    return (copies.groupBy("file_month").agg(
        F.sum(w).alias("n_rows"),
        _n().alias("_n_distinct"),
        weighted((pickup < start) | (pickup >= end)).alias("n_outside_month"),
        weighted(~zone_trip_kept(caps)).alias("n_removed"),
        weighted(F.col("passenger_count").isNull()).alias("n_no_passenger_count"),
        weighted(~(dropoff > pickup)).alias("n_end_not_after_start"),
    ).select("file_month", "n_rows", (F.col("n_rows") - F.col("_n_distinct")).alias("n_repeated"),
             "n_outside_month", "n_removed", "n_no_passenger_count", "n_end_not_after_start"))


def pickup_month_attribution(df: DataFrame, ts: str = "tpep_pickup_datetime", month: str = "file_month") -> DataFrame:
    """Trips per delivery file and calendar month of pickup, with whether the pickup month
    is earlier than (late delivery) or later than the file's month. A NULL pickup forms its
    own group."""
    pickup_month = F.date_format(F.col(ts), "yyyy-MM")
    return (df.groupBy(month, pickup_month.alias("pickup_month"))
            .agg(_n().alias("n_trips"))
            .withColumns({"is_late": F.col("pickup_month") < F.col(month),
                          "is_ahead": F.col("pickup_month") > F.col(month)}))
