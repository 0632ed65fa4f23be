"""Calendar, cluster and peak-hour features of a pickup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.functions.predicates import col_of
from tripscope.rules import N_CLUSTERS, PEAK_HOURS


def clock_hour(ts: str | Column) -> Column:
    """Start of the clock hour of a time without zone, whatever the session's time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def pickup_hour(ts: str | Column = "tpep_pickup_datetime") -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(col_of(ts)).cast("int")


def pickup_dayofweek(ts: str | Column = "tpep_pickup_datetime") -> Column:
    """Weekday numbered Sunday = 1 to Saturday = 7 (the profile numbering)."""
    return F.dayofweek(col_of(ts)).cast("int")


def day_of_week(ts: str | Column = "tpep_pickup_datetime") -> Column:
    """Weekday numbered Monday = 0 to Sunday = 6 (the model numbering)."""
    return F.weekday(col_of(ts)).cast("int")


def pickup_cluster(zone: str | Column = "PULocationID", n: int = N_CLUSTERS) -> Column:
    """Zone id modulo ``n``, never negative."""
    return F.pmod(col_of(zone), F.lit(n)).cast("int")


def is_peak_hour(hour: str | Column, peak_hours=PEAK_HOURS) -> Column:
    """1 for a peak hour, else 0 (a NULL hour is not peak)."""
    return F.when(col_of(hour).isin(*peak_hours), 1).otherwise(0).cast("int")


def calendar_columns(ts: str | Column = "tpep_pickup_datetime",
                     zone: str | Column = "PULocationID") -> dict[str, Column]:
    """The model's calendar features: hour, day_of_week, pickup_cluster, is_peak_hour."""
    hour = pickup_hour(ts)
    return {
        "hour": hour,
        "day_of_week": day_of_week(ts),
        "pickup_cluster": pickup_cluster(zone),
        "is_peak_hour": is_peak_hour(hour),
    }
