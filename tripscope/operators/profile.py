"""Column profiles of trip tables, computed in as few passes as possible.

Every scalar statistic of every column is one aggregate expression; a profile builds the
whole list and runs one ``agg`` per group, then reshapes the single wide row per group into a
long ``(group..., feature, ...)`` table with ``inline(array(struct(...)))``. Spark plans this
as one scan with partial aggregation, instead of one job per statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType, IntegerType, StringType

from tripscope.functions.calendar import pickup_dayofweek, pickup_hour
from tripscope.functions.predicates import outside_box
from tripscope.rules import CAPS, CITY_BOX, Caps, CityBox

# Columns the coordinate-trip profile summarises, and the percentiles it reports.
PROFILE_COLUMNS = ("fare_amount", "trip_distance", "passenger_count", "RateCodeID",
                   "pickup_longitude", "pickup_latitude")
PROFILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
CATEGORY_COLUMNS = ("RateCodeID", "passenger_count")


def _key(feature: str, stat: str) -> str:
    return f"{feature}__{stat}"


def long_form(wide: DataFrame, by: Sequence[str], features: Sequence[str],
              stats: Sequence[str], feature_col: str = "feature") -> DataFrame:
    """Reshape columns named ``<feature>__<stat>`` into one row per group and feature."""
    rows = [F.struct(F.lit(f).alias(feature_col),
                     *[F.col(_key(f, s)).alias(s) for s in stats]) for f in features]
    return wide.select(*by, F.inline(F.array(*rows)))


def wide_agg(df: DataFrame, by: Sequence[str], exprs: dict[str, Column]) -> DataFrame:
    """One aggregation of named expressions, grouped by ``by`` (globally when empty)."""
    named = [e.alias(k) for k, e in exprs.items()]
    return df.groupBy(*by).agg(*named) if by else df.agg(*named)


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of any numeric type, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def resolve_columns(df: DataFrame, wanted: Sequence[str]) -> list[str]:
    """Map wanted names to the table's own spelling, ignoring case; absent ones are skipped."""
    lower = {c.lower(): c for c in df.columns}
    return [lower[w.lower()] for w in wanted if w.lower() in lower]


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Columns with 1-based position, name (case kept) and Spark SQL type. Reads no rows."""
    schema = StructType([StructField("position", IntegerType(), False),
                         StructField("feature", StringType(), False),
                         StructField("data_type", StringType(), False)])
    rows = [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, schema)


def describe_numeric(df: DataFrame, cols: Sequence[str] = PROFILE_COLUMNS,
                     by: Sequence[str] = ("file_month",)) -> DataFrame:
    """Count of non-NULL values, mean, sample standard deviation, min and max, as numbers."""
    cols = resolve_columns(df, cols)
    exprs: dict[str, Column] = {}
    for c in cols:
        x = F.col(c).cast("double")
        exprs[_key(c, "n")] = F.count(x)
        exprs[_key(c, "mean")] = F.avg(x)
        exprs[_key(c, "stddev")] = F.stddev_samp(x)
        exprs[_key(c, "min")] = F.min(x)
        exprs[_key(c, "max")] = F.max(x)
    return long_form(wide_agg(df, by, exprs), by, cols, ["n", "mean", "stddev", "min", "max"])


def approx_quantiles(df: DataFrame, cols: Sequence[str] = PROFILE_COLUMNS,
                     probs: Sequence[float] = PROFILE_PROBS, rel_error: float = 0.01,
                     by: Sequence[str] = ("file_month",)) -> DataFrame:
    """Approximate percentiles from mergeable quantile sketches, all columns in one pass.

    ``percentile_approx`` builds one sketch per task and merges them, so memory per group is
    bounded by ``1 / rel_error`` whatever the group's size. Groups where a column has no
    value give no rows for it.
    """
    cols = resolve_columns(df, cols)
    accuracy = max(1, int(round(1.0 / rel_error)))
    exprs = {_key(c, "q"): F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy)
             for c in cols}
    wide = wide_agg(df, by, exprs)
    long = long_form(wide, by, cols, ["q"])
    return (long.filter(F.col("q").isNotNull())
            .select(*by, "feature",
                    F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"),
                                          F.col("q").alias("value")))))


def exact_quantiles(df: DataFrame, cols: Sequence[str] = PROFILE_COLUMNS,
                    probs: Sequence[float] = PROFILE_PROBS,
                    by: Sequence[str] = ("file_month",)) -> DataFrame:
    """Discrete percentiles: the smallest value v with at least ``prob * n`` values <= v.

    Values are first collapsed to (value, count) pairs with partial aggregation, so the
    shuffle carries distinct values only. Running counts over each group's sorted distinct
    values come from range partitions with per-partition offsets
    (:func:`tripscope.operators.lags.running_totals`), so no task holds a whole group, and a
    percentile is then a plain ``min`` per (group, prob).
    """
    from tripscope.operators.lags import running_totals

    cols = resolve_columns(df, cols)
    stacked = df.select(*by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])))
    counts = (stacked.filter(F.col("value").isNotNull())
              .groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("k")))
    group = [*by, "feature"]
    ranked = running_totals(counts, "k", "value", group, total="cum", group_total="n")
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    # A percentile is answered by the smallest distinct value whose running count reaches
    # prob * n: a plain min() per (group, prob), aggregated partially before its shuffle.
    return (ranked.withColumn("prob", F.explode(probs_col))
            .filter(F.col("cum") >= F.col("prob") * F.col("n"))
            .groupBy(*by, "feature", "prob").agg(F.min("value").alias("value")))


def top_value_counts(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS, k: int = 10,
                     by: Sequence[str] = ("file_month",)) -> DataFrame:
    """The k most frequent values of each column per group; NULL is a value of its own.

    Ties go to the smaller value, NULL after every number. Top-k per group is planned with a
    partial group limit before the shuffle, so only k rows per group and task move.
    """
    from pyspark.sql import Window

    cols = resolve_columns(df, cols)
    stacked = df.select(*by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("bigint").alias("value")) for c in cols])))
    counts = stacked.groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*by, "feature").orderBy(F.desc("n"), F.asc_nulls_last("value"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(*by, "feature", F.col("rank").cast("int"), "value", "n"))


def null_fractions(df: DataFrame, by: Sequence[str] = ("file_month",)) -> DataFrame:
    """Share of NULL values of every column (grouping columns included) per group.

    Only NULL counts: NaN, empty text and the text NULL are values.
    """
    exprs = {_key(c, "nulls"): F.count_if(F.col(c).isNull()) for c in df.columns}
    exprs["_n"] = F.count(F.lit(1))
    wide = wide_agg(df, by, exprs)
    long = long_form(wide.withColumns({_key(c, "null_fraction"): F.try_divide(
        F.col(_key(c, "nulls")).cast("double"), F.col("_n")) for c in df.columns}),
        by, df.columns, ["null_fraction"])
    return long


def out_of_bounds_count(df: DataFrame, box: CityBox = CITY_BOX,
                        by: Sequence[str] = ("file_month",)) -> DataFrame:
    """Raw trips whose pickup lies outside the box, and all rows, per group."""
    return df.groupBy(*by).agg(F.count_if(outside_box(box=box)).alias("n_outside"),
                               F.count(F.lit(1)).alias("n_rows"))


def non_positive_counts(df: DataFrame, cols: Sequence[str] = ("fare_amount", "trip_distance"),
                        by: Sequence[str] = ("file_month",)) -> DataFrame:
    """Rows with a value <= 0 per column; NULL and NaN are not counted."""
    exprs = {_key(c, "n"): F.count_if(F.col(c) <= 0) for c in cols}
    return long_form(wide_agg(df, by, exprs), by, cols, ["n"])


def outlier_counts(df: DataFrame, caps: Caps = CAPS, by: Sequence[str] = ("file_month",)) -> DataFrame:
    """Rows above the distance cap and above the fare cap; NaN counts as above every number."""
    limits = {"trip_distance": caps.distance, "fare_amount": caps.fare}
    exprs = {_key(c, "n"): F.count_if(F.col(c) > lim) for c, lim in limits.items()}
    return long_form(wide_agg(df, by, exprs), by, list(limits), ["n"])


def pearson(x: Column, y: Column) -> Column:
    """Population Pearson correlation as an aggregate; NULL when either side is constant.
    Clamped to [-1, 1] against rounding."""
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    paired = [F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)]
    varies = (F.min(paired[0]) != F.max(paired[0])) & (F.min(paired[1]) != F.max(paired[1]))
    return F.when(varies & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlations(df: DataFrame, pairs=(("fare_amount", "trip_distance"), ("tip_amount", "fare_amount")),
                 nulls: str = "zero", by: Sequence[str] = ("file_month",)) -> DataFrame:
    """Pearson correlation of each (x, y) pair per group.

    ``nulls="zero"`` reads a NULL x or y as 0 (the behaviour of ``DataFrame.stat.corr``);
    ``nulls="skip"`` drops pairs with a NULL side.
    """
    exprs = {}
    names = []
    for i, (x, y) in enumerate(pairs):
        cx, cy = F.col(x).cast("double"), F.col(y).cast("double")
        if nulls == "zero":
            cx, cy = F.coalesce(cx, F.lit(0.0)), F.coalesce(cy, F.lit(0.0))
        else:
            both = cx.isNotNull() & cy.isNotNull()
            cx, cy = F.when(both, cx), F.when(both, cy)
        exprs[_key(f"p{i}", "corr")] = pearson(cx, cy)
        names.append(f"p{i}")
    wide = wide_agg(df, by, exprs)
    rows = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(_key(f"p{i}", "corr")).alias("corr"))
            for i, (x, y) in enumerate(pairs)]
    return wide.select(*by, F.inline(F.array(*rows)))


def hourly_counts(df: DataFrame, ts: str = "tpep_pickup_datetime",
                  by: Sequence[str] = ("file_month",)) -> DataFrame:
    """Trips and mean fare per pickup hour; a NULL time forms its own group."""
    return (df.groupBy(*by, pickup_hour(ts).alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("n_trips"), F.avg("fare_amount").alias("mean_fare")))


def weekday_counts(df: DataFrame, ts: str = "tpep_pickup_datetime",
                   by: Sequence[str] = ("file_month",)) -> DataFrame:
    """Trips per weekday numbered Sunday = 1 to Saturday = 7; a NULL time is its own group."""
    return (df.groupBy(*by, pickup_dayofweek(ts).alias("pickup_dayofweek"))
            .agg(F.count(F.lit(1)).alias("n_trips")))


def compare_periods(df: DataFrame, baseline: str, current: str,
                    cols: Sequence[str] = ("fare_amount", "trip_distance", "passenger_count"),
                    period: str = "file_month") -> DataFrame:
    """Mean and sample standard deviation of each column in two periods, in one pass.

    Swapping ``baseline`` and ``current`` swaps the column pairs.
    """
    p = F.col(period)
    exprs: dict[str, Column] = {}
    for c in cols:
        x = F.col(c).cast("double")
        for tag, label in (("baseline", baseline), ("current", current)):
            v = F.when(p == label, x)
            exprs[_key(c, f"mean_{tag}")] = F.avg(v)
            exprs[_key(c, f"stddev_{tag}")] = F.stddev_samp(v)
    wide = wide_agg(df.filter(p.isin(baseline, current)), [], exprs)
    return long_form(wide, [], cols, ["mean_baseline", "mean_current", "stddev_baseline", "stddev_current"])


def numeric_stats(df: DataFrame, cols: Sequence[str] | None = None,
                  by: Sequence[str] = ("file_month",), undefined: float = 0.0) -> DataFrame:
    """Mean, min and max of every numeric column per group, as double.

    A statistic with no value in the group becomes ``undefined`` (0.0 by default), so a column
    that turns all-NULL shows as a full drop. NaN is a value above every number.
    """
    cols = [c for c in (cols or numeric_columns(df)) if c not in by]
    fill = F.lit(float(undefined))
    exprs: dict[str, Column] = {}
    for c in cols:
        x = F.col(c).cast("double")
        exprs[_key(c, "mean")] = F.coalesce(F.avg(x), fill)
        exprs[_key(c, "min")] = F.coalesce(F.min(x), fill)
        exprs[_key(c, "max")] = F.coalesce(F.max(x), fill)
    return long_form(wide_agg(df, by, exprs), by, cols, ["mean", "min", "max"])


def first_rows(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in the given order (a top-n, planned without a full sort)."""
    return df.orderBy(*order_by).limit(n)
