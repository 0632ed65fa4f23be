"""Joining a small derived table onto a large one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``small`` onto ``large`` without moving ``large``.

    For tables whose size the calendar, a model or the number of partitions sets, never the data:
    one row per month, per model term, or per month and shuffle partition.
    """
    return large.join(F.broadcast(small), on=on, how=how)
