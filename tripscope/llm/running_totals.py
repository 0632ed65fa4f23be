"""Totals over the rows before each row of its group, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(rows: DataFrame, group: str, order: list[str], amount: str | Column) -> DataFrame:
    """``rows`` with ``before``, the sum of ``amount`` over earlier rows of the group, and ``total``, over all.

    Rows are dealt to tasks by ranges of (group, order), so a group that holds most rows spreads over
    many tasks. Inside a range a window adds up; a table with one row for each group and range carries the
    sums on from range to range. NULL is a group like any other. Rows that tie in ``order`` come in any
    order, which changes nothing if they are equal. Empty ``rows`` give an empty result.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    ranged = (rows.withColumn("_amount", amount.cast("long")).checkpoint()
              .repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()).checkpoint())
    own = Window.partitionBy("_group")
    sums = (ranged.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_place"))
            .agg(F.sum("_amount").alias("_sum"))
            .withColumn("total", F.sum("_sum").over(own))
            .withColumn("_earlier", F.sum("_sum").over(own.orderBy("_place")) - F.col("_sum")))
    inside = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("_inside", F.sum("_amount").over(inside) - F.col("_amount"))
            .join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_place")))
            .withColumn("before", F.col("_earlier") + F.col("_inside"))
            .select(*rows.columns, "before", "total"))
