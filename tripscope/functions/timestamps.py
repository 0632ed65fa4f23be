"""Strict parsing of trip times delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.functions.predicates import col_of

# Accepted text layout: YYYY-MM-DD HH:MM:SS, with a space or a T between date and time.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def parse_trip_time(text: str | Column) -> Column:
    """Text time to ``timestamp_ntz``; NULL for NULL text, any other layout, or a time that
    names no real calendar instant (a day February lacks, a zero date, hour 24).

    ``try_cast`` validates the calendar and never raises under ANSI mode; the pattern check
    in front of it rejects the looser forms a cast would accept (dates alone, fractions).
    """
    text = col_of(text)
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def parse_time_columns(df, cols=("tpep_pickup_datetime", "tpep_dropoff_datetime")):
    """Replace the given text time columns by their parsed values, in place."""
    return df.withColumns({c: parse_trip_time(c) for c in cols})
