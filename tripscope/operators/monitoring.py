"""Model monitoring: regression error, feature drift and the retrain verdict.

These replace free-text judgements with deterministic rules (see ``tripscope.rules``):
a feature drifts when its mean moves by more than a share of the baseline's magnitude, and a
model is Degraded, and must be retrained, when R squared falls below a floor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.predicates import nan_to_null
from tripscope.rules import DRIFT, HEALTH, DriftRule, HealthRule


def r_squared(error: Column, label: Column) -> Column:
    """1 - mean squared error / population variance of the label, as an aggregate.

    NULL for a constant label: merged partial variances leave a tiny remainder instead of 0."""
    return F.when(F.min(label) != F.max(label), 1.0 - F.try_divide(F.avg(error * error), F.var_pop(label)))


def regression_metrics(scored: DataFrame, label: str = "total_amount", prediction: str = "prediction",
                       by: Sequence[str] = (), also: Mapping[str, Column] | None = None) -> DataFrame:
    """RMSE, R squared and MAE of ``prediction`` against ``label``, per group, in one pass.

    With e = prediction - label: rmse = sqrt(mean e^2), mae = mean |e| and
    r2 = 1 - mean e^2 / population variance of the label, NULL when that variance is 0.
    ``also`` names further aggregates of the scored rows, taken in the same pass.
    """
    e = F.col(prediction) - F.col(label)
    exprs = [F.count(F.lit(1)).alias("n_rows"),
             F.sqrt(F.avg(e * e)).alias("rmse"),
             r_squared(e, F.col(label)).alias("r2"),
             F.avg(F.abs(e)).alias("mae"),
             *[value.alias(name) for name, value in (also or {}).items()]]
    return scored.groupBy(*by).agg(*exprs) if by else scored.agg(*exprs)


def health_status(r2: str | Column = "r2", rmse: str | Column = "rmse",
                  rule: HealthRule = HEALTH) -> dict[str, Column]:
    """``model_health_status`` (Degraded, Unknown or Healthy) and ``requires_retraining``."""
    r2 = F.col(r2) if isinstance(r2, str) else r2
    rmse = F.col(rmse) if isinstance(rmse, str) else rmse
    degraded = F.coalesce(r2 < rule.min_r2, F.lit(False))
    if rule.max_rmse is not None:
        degraded = degraded | F.coalesce(rmse > rule.max_rmse, F.lit(False))
    status = F.when(degraded, "Degraded").when(r2.isNull(), "Unknown").otherwise("Healthy")
    return {"model_health_status": status, "requires_retraining": degraded}


def evaluation_summary(r2: str | Column = "r2", rule: HealthRule = HEALTH) -> Column:
    """A one-line explanation of the verdict that states R squared and the floor."""
    r2 = F.col(r2) if isinstance(r2, str) else r2
    shown = F.format_number(r2, 4)
    return (F.when(r2.isNull(), F.lit("R2 could not be computed; model health is unknown"))
            .when(r2 < rule.min_r2, F.concat(F.lit("R2 of "), shown,
                                             F.lit(f" is below the {rule.min_r2:.2f} threshold; retrain the model")))
            .otherwise(F.concat(F.lit("R2 of "), shown, F.lit(f" meets the {rule.min_r2:.2f} threshold"))))


def drift_flags(mean_before: Column, mean_after: Column, rule: DriftRule = DRIFT) -> dict[str, Column]:
    """``rel_change`` (NULL for a zero baseline) and ``drifted``."""
    change = mean_after - mean_before
    return {
        "rel_change": F.try_divide(change, F.abs(mean_before)),
        "drifted": F.when(mean_before == 0, mean_after != 0)
                    .otherwise(F.abs(change) > F.lit(rule.threshold) * F.abs(mean_before)),
    }


def feature_drift(df: DataFrame, features: Sequence[str], baseline: str, current: str,
                  period: str = "file_month", rule: DriftRule = DRIFT, undefined: float = 0.0) -> DataFrame:
    """Per feature: baseline and current means (``undefined`` when a period has no value),
    relative change and the drift flag. One pass over both periods."""
    p = F.col(period)
    exprs = []
    for i, f in enumerate(features):
        v = nan_to_null(F.col(f).cast("double"))
        exprs.append(F.coalesce(F.avg(F.when(p == baseline, v)), F.lit(undefined)).alias(f"b_{i}"))
        exprs.append(F.coalesce(F.avg(F.when(p == current, v)), F.lit(undefined)).alias(f"c_{i}"))
    wide = df.filter(p.isin(baseline, current)).agg(*exprs)
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"b_{i}").alias("mean_baseline"),
                     F.col(f"c_{i}").alias("mean_current")) for i, f in enumerate(features)]
    long = wide.select(F.inline(F.array(*rows)))
    return long.withColumns(drift_flags(F.col("mean_baseline"), F.col("mean_current"), rule))


def consecutive_drift(df: DataFrame, features: Sequence[str], period: str = "file_month",
                      rule: DriftRule = DRIFT, undefined: float = 0.0) -> DataFrame:
    """Drift of every feature between each period and the period before it.

    One aggregation gives each period's means (one row per period); a window over that small
    table pairs each period with its predecessor.
    """
    from pyspark.sql import Window

    exprs = [F.coalesce(F.avg(nan_to_null(F.col(f).cast("double"))), F.lit(undefined)).alias(f"m_{i}")
             for i, f in enumerate(features)]
    means = df.groupBy(period).agg(*exprs)
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"m_{i}").alias("mean")) for i, f in enumerate(features)]
    long = means.select(F.col(period).alias("current_month"), F.inline(F.array(*rows)))
    w = Window.partitionBy("feature").orderBy("current_month")
    paired = (long.withColumns({"previous_month": F.lag("current_month").over(w),
                                "mean_previous": F.lag("mean").over(w)})
              .filter(F.col("previous_month").isNotNull())
              .withColumnRenamed("mean", "mean_current"))
    return (paired.withColumns(drift_flags(F.col("mean_previous"), F.col("mean_current"), rule))
            .select("previous_month", "current_month", "feature", "mean_previous", "mean_current",
                    "rel_change", "drifted"))


def drift_report(drift: DataFrame) -> DataFrame:
    """One row: whether any feature drifted, the drifted names sorted, and an explanation."""
    changed = F.when(F.col("drifted"), F.col("feature"))
    detail = F.when(F.col("drifted"), F.concat(
        F.col("feature"), F.lit(" mean moved from "), F.format_number(F.col("mean_baseline"), 4),
        F.lit(" to "), F.format_number(F.col("mean_current"), 4),
        F.coalesce(F.concat(F.lit(" ("), F.format_number(F.col("rel_change") * 100, 1), F.lit("%)")),
                   F.lit(""))))
    agg = drift.agg(F.coalesce(F.bool_or("drifted"), F.lit(False)).alias("drift_detected"),
                    F.sort_array(F.collect_list(changed)).alias("drifted_features"),
                    F.sort_array(F.collect_list(detail)).alias("_details"))
    explanation = F.when(F.size("drifted_features") == 0, F.lit("No feature mean moved beyond the drift threshold"))\
        .otherwise(F.concat(F.lit("Drift detected: "), F.array_join("_details", "; ")))
    return agg.select("drift_detected", "drifted_features", explanation.alias("drift_explanation"))


def error_slices(scored: DataFrame, dimensions: Mapping[str, Column], label: str = "total_amount",
                 prediction: str = "prediction", by: str = "file_month") -> DataFrame:
    """Where a model goes wrong: error of each slice of every dimension, and its share of the squared error.

    Returns ``by``, dimension, slice (a number; NULL is a slice of its own), n_rows, bias, rmse and
    error_share (NULL if the group has no error). Rows are summed up once by all dimensions together; only
    that far smaller table is repeated for each of them.
    """
    error = F.col(prediction) - F.col(label)
    cells = scored.groupBy(by, *[value.cast("double").alias(name) for name, value in dimensions.items()]).agg(
        F.count(F.lit(1)).alias("n"), F.sum(error).alias("e"), F.sum(error * error).alias("ee"))
    sliced = cells.select(by, "n", "e", "ee", F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("slice")) for name in dimensions])))
    slices = sliced.groupBy(by, "dimension", "slice").agg(*[F.sum(name).alias(name) for name in ("n", "e", "ee")])
    total = F.sum("ee").over(Window.partitionBy(by, "dimension"))
    return slices.select(by, "dimension", "slice", F.col("n").alias("n_rows"), (F.col("e") / F.col("n")).alias("bias"),
                         F.sqrt(F.col("ee") / F.col("n")).alias("rmse"),
                         F.when(total > 0, F.col("ee") / total).alias("error_share"))
