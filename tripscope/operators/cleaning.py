"""Cleaning of trip tables and the audits that count what cleaning removes.

Each rule is one Column predicate (see ``tripscope.functions.predicates``), so cleaning is a
single filter that Spark fuses with the scan, and audits count with ``count_if`` over the
same predicate in one aggregation: one pass however many counts are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collections.abc import Sequence

from pyspark.sql.types import NumericType

from tripscope.functions.predicates import (coordinate_trip_kept, in_box, is_number, rejection_reason,
                                            zone_trip_kept)
from tripscope.rules import CAPS, CITY_BOX, Caps, CityBox


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project ``cols`` in the given order, matching names without regard to case."""
    lower = {c.lower(): c for c in df.columns}
    missing = [c for c in cols if c.lower() not in lower]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.select(*[F.col(lower[c.lower()]) for c in cols])


def select_numeric(df: DataFrame) -> DataFrame:
    """Project the columns of numeric type, in table order."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)])


def cast_double(df: DataFrame, cols: Sequence[str] = ("trip_distance", "fare_amount", "tip_amount",
                                                       "total_amount")) -> DataFrame:
    """Cast columns to double in one projection; text that is not a number becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in cols})


def drop_missing(df: DataFrame, cols: Sequence[str] = ("fare_amount", "trip_distance", "pickup_latitude",
                                                        "pickup_longitude")) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL or NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_number(c)
    return df.filter(cond)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project ``cols`` and keep the rows where all of them are present (NULL or NaN dropped)."""
    return drop_missing(df.select(*cols), cols)


def filter_bounding_box(df: DataFrame, box: CityBox = CITY_BOX) -> DataFrame:
    """Keep pickups inside the box, edges included; a NULL coordinate is not inside."""
    return df.filter(in_box(box=box))


def filter_positive(df: DataFrame, cols: Sequence[str] = ("fare_amount", "trip_distance")) -> DataFrame:
    """Keep rows where every column is above zero."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return df.filter(cond)


def filter_caps(df: DataFrame, caps: Caps = CAPS) -> DataFrame:
    """Keep rows within the fare and distance caps; rows above them are dropped, not clipped."""
    return df.filter((F.col("fare_amount") <= caps.fare) & (F.col("trip_distance") <= caps.distance))


def sort_report(df: DataFrame, keys: Sequence) -> DataFrame:
    """Order a small report for display (counts descending, or hours ascending, ...)."""
    return df.orderBy(*keys)


def clean_coordinate_trips(df: DataFrame, box: CityBox = CITY_BOX, caps: Caps = CAPS) -> DataFrame:
    """Keep valid coordinate trips; every column and every repeat is kept unchanged."""
    return df.filter(coordinate_trip_kept(box, caps))


def clean_zone_trips(df: DataFrame, caps: Caps = CAPS) -> DataFrame:
    """Keep zone trips whose fare and distance are present, positive and within caps."""
    return df.filter(zone_trip_kept(caps))


def cleaning_audit(df: DataFrame, by=("file_month",), box: CityBox = CITY_BOX,
                   caps: Caps = CAPS) -> DataFrame:
    """Rows, kept rows and removed rows per group of coordinate trips.

    Removed is rows minus kept, so a row with a NULL coordinate counts as removed even
    though it is not outside the box.
    """
    kept = coordinate_trip_kept(box, caps)
    return (df.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(kept).alias("n_kept"))
            .withColumn("n_removed", F.col("n_rows") - F.col("n_kept")))


def tag_rejections(df: DataFrame, box: CityBox = CITY_BOX, caps: Caps = CAPS,
                   column: str = "reason") -> DataFrame:
    """Append the first cleaning rule each row breaks, or ``kept``."""
    return df.withColumn(column, rejection_reason(box, caps))


def rejection_counts(tagged: DataFrame, by=("file_month",), column: str = "reason") -> DataFrame:
    """Rows per group and reason; reasons without rows are absent."""
    return tagged.groupBy(*by, column).agg(F.count(F.lit(1)).alias("n_rows"))
