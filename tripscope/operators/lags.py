"""Row lags in a total order, computed in parallel.

A lag "k rows earlier within the month" depends on the position of every row in its month.
A window partitioned only by month would put a whole month on one task, so instead:

1. Rows get a unique tie-breaker (rows equal in every column are interchangeable, so any
   tie-breaker is correct) and are range-partitioned and sorted on (group, order, tie). Range
   partitioning samples the keys, so a hot month, a hot pickup time or a large group of
   identical rows is split across tasks like any other range.
2. Each row's index inside its range partition comes from ``monotonically_increasing_id``,
   whose documented layout keeps the partition in the upper bits and the record number in
   the lower 33 bits. The partitioned, numbered rows are checkpointed to reliable storage so
   that recomputation after a lost executor sees the same order and numbering.
3. A small table of (partition, group) sizes yields each partition's starting offset within
   its group, giving every row a dense position.
4. Positions are cut into fixed-size blocks; the last ``max(offsets)`` rows of each block are
   copied into the next block, and ``lag`` runs within (group, block). Copies are dropped.

Tasks never hold more than one block, whatever the size or skew of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.predicates import nan_to_null
from tripscope.operators.joins import join_small

#: Small enough for a month of a few million rows to keep all cores busy.
BLOCK_ROWS = 1 << 16
_LOW_BITS = (1 << 33) - 1


def dense_positions(df: DataFrame, order_by: Sequence[str | Column], by: Sequence[str] = (),
                    num_partitions: int | None = None, position: str = "_pos",
                    keep: Sequence[str] | None = None) -> DataFrame:
    """Append a 0-based position of each row within its group in the given order.

    Ties beyond ``order_by`` are broken arbitrarily, which is exact when tied rows are
    interchangeable. The result is checkpointed (lineage cut) in the session's checkpoint
    folder, with the columns in ``keep`` and ``by`` only unless ``keep`` is None.
    """
    spark = df.sparkSession
    from tripscope.session import checkpoint_root

    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in (*by, *order_by)]
    kept = df.columns if keep is None else list(dict.fromkeys([*by, *keep]))
    numbered = (df.withColumn("_tie", F.monotonically_increasing_id())
                .repartitionByRange(n, *keys, F.col("_tie"))
                .sortWithinPartitions(*keys, F.col("_tie"))
                .withColumn("_rid", F.monotonically_increasing_id())
                .withColumns({"_part": F.shiftright(F.col("_rid"), 33),
                              "_idx": F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))})
                .select(*kept, "_part", "_idx")
                .checkpoint(eager=True))
    sizes = numbered.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_k"),
                                               F.min("_idx").alias("_first"))
    run = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *by, "_first",
                           F.coalesce(F.sum("_k").over(run), F.lit(0)).alias("_offset"))
    return (join_small(numbered, offsets, on=["_part", *by])
            .withColumn(position, F.col("_offset") + F.col("_idx") - F.col("_first"))
            .drop("_part", "_idx", "_first", "_offset"))


def positional_lags(positioned: DataFrame, value: str, offsets: Sequence[int] = (1, 24),
                    by: Sequence[str] = (), position: str = "_pos", prefix: str = "lag_",
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``value`` from ``k`` positions earlier in the same group, for each k in ``offsets``.

    NaN is read as missing. A lag with no earlier row, or whose earlier value is missing, is
    NULL here (see :func:`fill_lags`).
    """
    reach = max(offsets)
    if block_rows < reach:
        raise ValueError("block_rows must be at least the largest lag")
    pos = F.col(position)
    base = positioned.withColumns({"_block": F.floor(pos / block_rows), "_copy": F.lit(False),
                                   "_v": nan_to_null(value)})
    tail = (base.filter(pos % block_rows >= block_rows - reach)
            .withColumns({"_block": F.col("_block") + 1, "_copy": F.lit(True)}))
    w = Window.partitionBy(*by, "_block").orderBy(position)
    lagged = base.unionByName(tail).withColumns(
        {f"{prefix}{k}": F.lag("_v", k).over(w) for k in offsets})
    # A lag must come from the same group and exactly k positions earlier; rows copied from
    # an earlier block satisfy that by construction, and partition boundaries cannot be
    # crossed because the window is partitioned by group.
    return lagged.filter(~F.col("_copy")).drop("_block", "_copy", "_v")


def group_means(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "_mean") -> DataFrame:
    """Mean of the non-NULL, non-NaN values of ``value`` per group."""
    agg = F.avg(nan_to_null(value)).alias(name)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def fill_lags(lagged: DataFrame, source: DataFrame, value: str, lag_cols: Sequence[str],
              by: Sequence[str] = (), fill_value: float | None = None) -> DataFrame:
    """Replace missing lags by the group's mean of ``value`` (computed on ``source``, which
    includes the rows being filled), or by ``fill_value`` when given."""
    if fill_value is not None:
        return lagged.withColumns({c: F.coalesce(F.col(c), F.lit(float(fill_value))) for c in lag_cols})
    means = group_means(source, value, by)
    if not by:
        mean = means.first()["_mean"]
        fill = F.lit(mean).cast("double")
        return lagged.withColumns({c: F.coalesce(F.col(c), fill) for c in lag_cols})
    joined = join_small(lagged, means, on=list(by), how="left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.col("_mean")) for c in lag_cols}).drop("_mean")


def row_lags(df: DataFrame, value: str, order_by: Sequence[str | Column], by: Sequence[str] = (),
             offsets: Sequence[int] = (1, 24), fill_value: float | None = None,
             num_partitions: int | None = None, block_rows: int = BLOCK_ROWS,
             keep: Sequence[str] | None = None) -> DataFrame:
    """Append ``lag_k`` columns: ``value`` of the row k places earlier in the order, within
    each group, filled with the group's mean where there is no such row or it is missing.

    ``keep`` names the columns that are still needed beside ``by`` and ``value`` once rows are in order;
    all, if None."""
    positioned = dense_positions(df, order_by, by, num_partitions, keep=None if keep is None else [value, *keep])
    lagged = positional_lags(positioned, value, offsets, by, block_rows=block_rows)
    return fill_lags(lagged, df, value, [f"lag_{k}" for k in offsets], by, fill_value).drop("_pos")


def full_row_order(df: DataFrame, first: str) -> list[str]:
    """``first`` then every other column in table order: a total order up to identical rows."""
    return [first] + [c for c in df.columns if c != first]


def running_totals(df: DataFrame, weight: str, order_by: str, by: Sequence[str] = (),
                   num_partitions: int | None = None, total: str = "_cum", group_total: str = "_n") -> DataFrame:
    """Running sum of ``weight`` in ascending ``order_by`` within each group (``order_by``
    unique within a group), plus the group's grand total.

    Like :func:`dense_positions`, rows are range-partitioned on (group, order) and
    checkpointed; a small table of per-partition sums gives each partition's starting offset,
    and the running sum inside a partition is a window over (partition, group), so no task
    holds a whole group however large it is.
    """
    spark = df.sparkSession
    from tripscope.session import checkpoint_root

    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(c) for c in by], F.col(order_by))
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    sums = ranged.groupBy("_part", *by).agg(F.sum(weight).alias("_s"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", *by, F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_offset"),
                          F.sum("_s").over(Window.partitionBy(*by)).alias(group_total))
    inside = Window.partitionBy("_part", *by).orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    return (join_small(ranged, offsets, on=["_part", *by])
            .withColumn(total, F.col("_offset") + F.sum(weight).over(inside))
            .drop("_part", "_offset"))
