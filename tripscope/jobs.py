"""End-to-end jobs: each composes operators into one plan, writes what it must, and returns
named DataFrames. Output folders are arguments; the jobs remove nothing.

Where a job both writes rows and reports on them, it reads its report back from what it
wrote (columnar, cheap) or checkpoints the small report, so the report never silently
recomputes the whole input and never depends on an in-memory cache surviving.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tripscope.functions.calendar import pickup_dayofweek, pickup_hour
from tripscope.functions.predicates import coordinate_trip_kept, outside_box
from tripscope.functions.timestamps import parse_time_columns
from tripscope.operators import cleaning, monitoring, profile
from tripscope.operators.forest import fit_forest, save_model
from tripscope.operators.linear import LinearModel, fit_least_squares, model_rows, predict
from tripscope.operators.preprocessing import plan_table, propose_plan
from tripscope.rules import CAPS, CITY_BOX, DRIFT, HEALTH, LINEAR_FEATURES, LINEAR_LABEL
from tripscope.schemas import YELLOW_TRIPS
from tripscope.sources.csv import read_csv, write_csv
from tripscope.sources.tables import check_schema

log = logging.getLogger("tripscope")


# ---------------------------------------------------------------- quarantine

@dataclass
class QuarantineResult:
    cleaned_path: str
    quarantine_path: str
    counts: DataFrame


def quarantine(df: DataFrame, cleaned_path: str, quarantine_path: str) -> QuarantineResult:
    """Write kept coordinate trips to ``cleaned_path`` and rejected ones, unchanged plus their
    ``reason``, to ``quarantine_path`` (both Parquet, partitioned by month). The input is
    scanned once (kept in memory and on disk while both tables are written); the counts per
    month and reason are then read from the written tables' month and reason columns."""
    tagged = cleaning.tag_rejections(df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = F.col("reason") == "kept"
        tagged.filter(kept).drop("reason").write.mode("overwrite").partitionBy("file_month").parquet(cleaned_path)
        tagged.filter(~kept).write.mode("overwrite").partitionBy("file_month").parquet(quarantine_path)
    finally:
        tagged.unpersist()
    spark = df.sparkSession
    # Declared schemas, since a table without rows has no file to take one from.
    cleaned = spark.read.schema(df.schema).parquet(cleaned_path).select("file_month", F.lit("kept").alias("reason"))
    rejected = spark.read.schema(tagged.schema).parquet(quarantine_path).select("file_month", "reason")
    counts = cleaning.rejection_counts(cleaned.unionByName(rejected))
    return QuarantineResult(cleaned_path, quarantine_path, counts)


# ---------------------------------------------------------------- profile

@dataclass
class Profile:
    """The profile of cleaned months: every section as its own DataFrame."""

    scalars: DataFrame       # (file_month, section, feature, key, value): counts, summaries, quantiles, quality, correlations
    groups: DataFrame        # (file_month, section, feature, key, value): hourly counts and fares, weekday and value counts
    preview: DataFrame       # first rows of each month in pickup order, with their place
    reconcile: DataFrame     # first complete rows: total_amount beside fare + tip
    schema: DataFrame        # (position, feature, data_type)

    def as_long_table(self) -> DataFrame:
        """Every statistic as a row with its ``value``, and every field of the preview as a row with its
        ``text`` (section ``preview``, the row's place as key)."""
        fields = [F.struct(F.lit(c).alias("feature"), F.col("place").cast("string").alias("key"),
                           F.lit(None).cast("double").alias("value"), F.col(c).cast("string").alias("text"))
                  for c in self.preview.columns if c not in ("file_month", "place")]
        preview = self.preview.select("file_month", F.lit("preview").alias("section"), F.inline(F.array(*fields)))
        return self.scalars.unionByName(self.groups).withColumn("text", F.lit(None).cast("string")).unionByName(preview)


def _stat(section: str, feature: str, key: str, value: Column) -> Column:
    return F.struct(F.lit(section).alias("section"), F.lit(feature).alias("feature"),
                    F.lit(key).alias("key"), value.cast("double").alias("value"))


def profile_months(df: DataFrame, by: str = "file_month", cols: Sequence[str] = profile.PROFILE_COLUMNS,
                   probs: Sequence[float] = profile.PROFILE_PROBS, rel_error: float = 0.01,
                   top_k: int = 10, preview_rows: int = 5) -> Profile:
    """Profile every month of raw coordinate trips in two scans.

    Scan one is a single aggregation per month: raw and kept row counts, NULL shares and
    quality counts over raw rows (outside the box, non-positive, above caps), and over kept
    rows the count, mean, standard deviation, min, max and approximate percentiles of each
    profiled column and the fare correlations. Scan two is one grouping-sets aggregation of
    kept rows by pickup hour, weekday, rate code and passenger count.
    """
    kept = coordinate_trip_kept(CITY_BOX, CAPS)
    cols = profile.resolve_columns(df, cols)
    stats = [_stat("rows", "*", "n_rows", F.count(F.lit(1))), _stat("rows", "*", "n_kept", F.count_if(kept))]
    for c in df.columns:
        stats.append(_stat("null_fraction", c, "share",
                           F.try_divide(F.count_if(F.col(c).isNull()).cast("double"), F.count(F.lit(1)))))
    stats += [_stat("quality", "pickup", "n_outside_box", F.count_if(outside_box(box=CITY_BOX))),
              _stat("quality", "fare_amount", "n_non_positive", F.count_if(F.col("fare_amount") <= 0)),
              _stat("quality", "trip_distance", "n_non_positive", F.count_if(F.col("trip_distance") <= 0)),
              _stat("quality", "fare_amount", "n_over_cap", F.count_if(F.col("fare_amount") > CAPS.fare)),
              _stat("quality", "trip_distance", "n_over_cap", F.count_if(F.col("trip_distance") > CAPS.distance))]
    accuracy = max(1, int(round(1.0 / rel_error)))
    for c in cols:
        x = F.when(kept, F.col(c).cast("double"))
        stats += [_stat("describe", c, "n", F.count(x)), _stat("describe", c, "mean", F.avg(x)),
                  _stat("describe", c, "stddev", F.stddev_samp(x)), _stat("describe", c, "min", F.min(x)),
                  _stat("describe", c, "max", F.max(x))]
        q = F.percentile_approx(x, list(probs), accuracy)
        stats += [_stat("quantile", c, str(p), q[i]) for i, p in enumerate(probs)]
    for x, y in (("fare_amount", "trip_distance"), ("tip_amount", "fare_amount")):
        cx = F.when(kept, F.coalesce(F.col(x).cast("double"), F.lit(0.0)))
        cy = F.when(kept, F.coalesce(F.col(y).cast("double"), F.lit(0.0)))
        stats.append(_stat("correlation", x, y, profile.pearson(cx, cy)))
    scalars = df.groupBy(by).agg(F.array(*stats).alias("_s")).select(F.col(by).alias("file_month"),
                                                                     F.inline("_s"))

    parsed = parse_time_columns(df.filter(kept), ["tpep_pickup_datetime"])
    # Grouped by all four keys first, so that only this small table is copied for the grouping sets.
    grouped = parsed.groupBy(by, pickup_hour().alias("hour"), pickup_dayofweek().alias("weekday"),
                             F.col("RateCodeID").cast("bigint").alias("rate"),
                             F.col("passenger_count").cast("bigint").alias("passengers")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fares"))
    sets = grouped.groupingSets([[by, "hour"], [by, "weekday"], [by, "rate"], [by, "passengers"]],
                                by, "hour", "weekday", "rate", "passengers").agg(
        F.sum("n").cast("double").alias("n"), F.sum("fares").alias("fares"), F.grouping_id().alias("_g"))

    def group(section: str, feature: str, key: str, value: Column, code: Column = F.lit(None)) -> Column:
        return F.struct(F.lit(section).alias("section"), F.lit(feature).alias("feature"),
                        F.col(key).cast("string").alias("key"), value.alias("value"), code.cast("bigint").alias("_code"))

    n = F.col("n")
    tall = sets.select(F.col(by).alias("file_month"), F.inline(
        F.when(F.col("_g") == 7, F.array(group("trips_per_hour", "pickup_hour", "hour", n),
                                         group("mean_fare_per_hour", "pickup_hour", "hour", F.col("fares") / n)))
        .when(F.col("_g") == 11, F.array(group("trips_per_weekday", "pickup_dayofweek", "weekday", n)))
        .when(F.col("_g") == 13, F.array(group("value_count", "RateCodeID", "rate", n, F.col("rate"))))
        .otherwise(F.array(group("value_count", "passenger_count", "passengers", n, F.col("passengers"))))))
    # Only value counts compete for the top places: any other statistic is alone in its window.
    alone = F.when(F.col("section") != "value_count", F.struct("section", "key"))
    w = Window.partitionBy("file_month", "feature", alone).orderBy(F.desc("value"), F.asc_nulls_last("_code"))
    groups = tall.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top_k).drop("_r", "_code")

    kept_rows = df.filter(kept)
    order = [by, "tpep_pickup_datetime"] + [c for c in df.columns if c not in (by, "tpep_pickup_datetime")]
    wp = Window.partitionBy(by).orderBy(*order[1:])
    preview = (kept_rows.withColumn("place", F.row_number().over(wp)).filter(F.col("place") <= preview_rows)
               .withColumnRenamed(by, "file_month"))
    complete = kept_rows.filter(F.col("total_amount").isNotNull() & F.col("fare_amount").isNotNull()
                                & F.col("tip_amount").isNotNull())
    reconcile = (complete.withColumn("_r", F.row_number().over(wp)).filter(F.col("_r") <= preview_rows)
                 .select(by, "tpep_pickup_datetime", "total_amount",
                         (F.col("fare_amount") + F.col("tip_amount")).alias("fare_plus_tip")))
    return Profile(scalars, groups, preview, reconcile, profile.schema_report(df.sparkSession, df))


# ---------------------------------------------------------------- clean and profile

@dataclass
class CleanAndProfile:
    comparison: DataFrame   # (file_month, feature, n_rows, n_kept, mean, stddev)
    audit: DataFrame        # (file_month, n_rows, n_kept, n_removed)
    profile: DataFrame      # long profile table of the cleaned months
    export_path: str
    skipped_months: list[str] = field(default_factory=list)


def clean_and_profile(df: DataFrame, out_dir: str, months: Sequence[str] | None = None,
                      features: Sequence[str] = ("fare_amount", "trip_distance", "passenger_count")) -> CleanAndProfile:
    """Load the chosen months, parse times, clean, audit, export each month's kept rows as
    CSV (replacing only that month's earlier export), profile, and compare the months.

    A requested month with no rows is reported in the log and skipped. The input is read once:
    its parsed rows are kept in memory and on disk while they are summarised and exported; the
    summaries are checkpointed so they outlive that cache.
    """
    chosen = F.col("file_month").isNotNull() if months is None else F.col("file_month").isin(*months)
    parsed = (parse_time_columns(df.filter(chosen))
              .withColumn("_kept", coordinate_trip_kept(CITY_BOX, CAPS))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        kept = F.col("_kept")
        exprs = [F.count(F.lit(1)).alias("n_rows"), F.count_if(kept).alias("n_kept")]
        for i, c in enumerate(features):
            x = F.when(kept, F.col(c).cast("double"))
            exprs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
        wide = parsed.groupBy("file_month").agg(*exprs).checkpoint(eager=True)
        # One row per month present: bounded by the calendar, not by the data.
        n_kept = {row.file_month: row.n_kept for row in wide.select("file_month", "n_kept").collect()}
        skipped = [m for m in months or () if m not in n_kept]
        for m in skipped:
            log.warning("month %s has no rows; skipped", m)
        write_csv(parsed.filter("_kept").drop("_kept"), f"{out_dir}/csv", partition_by="file_month",
                  replace="partitions")
        # A month that keeps no row has no partition above to replace its earlier export with.
        for month in [m for m, n in n_kept.items() if n == 0]:
            write_csv(parsed.filter("false").drop("_kept", "file_month"), f"{out_dir}/csv/file_month={month}")
        prof = profile_months(parsed.filter(kept).drop("_kept")).as_long_table().checkpoint(eager=True)
    finally:
        parsed.unpersist()
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"))
            for i, c in enumerate(features)]
    comparison = wide.select("file_month", "n_rows", "n_kept", F.inline(F.array(*rows))) \
        .select("file_month", "feature", "n_rows", "n_kept", "mean", "stddev")
    audit = wide.select("file_month", "n_rows", "n_kept", (F.col("n_rows") - F.col("n_kept")).alias("n_removed"))
    return CleanAndProfile(comparison, audit, prof, f"{out_dir}/csv", skipped)


# ---------------------------------------------------------------- linear model scenarios

@dataclass
class TrainingResult:
    coefficients: DataFrame   # (term, coefficient)
    statistics: DataFrame     # (feature, mean, min, max) of the baseline model rows
    plan: DataFrame           # (feature, action, strategy)
    model: LinearModel
    model_path: str | None


def initial_training(df: DataFrame, baseline: str, model_path: str | None = None,
                     features: Sequence[str] = LINEAR_FEATURES, label: str = LINEAR_LABEL,
                     id_cols: Sequence[str] = ()) -> TrainingResult:
    """Scenario one: statistics snapshot of the baseline month's model columns, a feature
    plan from the month's schema and statistics, and a least-squares model of the label
    (saved when ``model_path`` is given)."""
    month = df.filter(F.col("file_month") == baseline)
    rows = model_rows(month, features, label)
    stats = profile.numeric_stats(rows, [*features, label], by=()).checkpoint(eager=True)
    plan = plan_table(df.sparkSession, propose_plan(month, label, id_cols))
    coefficients = fit_least_squares(rows, features, label).select("term", "coefficient")
    model = LinearModel.from_table(coefficients, features)
    if model_path:
        model.save(df.sparkSession, model_path)
    return TrainingResult(model.to_table(df.sparkSession), stats, plan, model, model_path)


@dataclass
class MonitoringResult:
    report: DataFrame        # one row: metrics, drift and verdict
    metrics: DataFrame
    drift: DataFrame
    drift_report: DataFrame
    statistics: DataFrame    # current month snapshot


def monitor_model(df: DataFrame, model: LinearModel, baseline: str, current: str,
                  features: Sequence[str] = LINEAR_FEATURES, label: str = LINEAR_LABEL) -> MonitoringResult:
    """Scenario two: score the current month, measure error, check drift of the model
    columns between the months, and decide on retraining (drift does not change the verdict).
    """
    rows = model_rows(df, features, label)
    current_rows = rows.filter(F.col("file_month") == current)
    metrics = monitoring.regression_metrics(predict(current_rows, model), label)
    drift = monitoring.feature_drift(rows, [*features, label], baseline, current, rule=DRIFT)
    report = monitoring.drift_report(drift)
    stats = profile.numeric_stats(current_rows, [*features, label], by=()).checkpoint(eager=True)
    m = metrics.first()
    d = report.first()
    spark = df.sparkSession
    verdict = spark.createDataFrame(
        [(m["rmse"], m["r2"], m["mae"], d["drift_detected"], ",".join(d["drifted_features"]))],
        "rmse double, r2 double, mae double, drift_detected boolean, drifted_features string")
    verdict = verdict.withColumns(monitoring.health_status("r2", "rmse", HEALTH))
    return MonitoringResult(verdict, metrics, drift, report, stats)


# ---------------------------------------------------------------- demand model

@dataclass
class DemandTraining:
    features: DataFrame      # feature rows of the export month
    model_path: str
    export_path: str


def train_demand_model(df: DataFrame, train_month: str, export_month: str, model_path: str,
                       export_path: str) -> DemandTraining:
    """Build demand features for both months, fit and save the forest on the training
    month, and write the export month's feature rows as CSV with a header."""
    from tripscope.operators.demand import demand_features

    feats = demand_features(df.filter(F.col("file_month").isin(train_month, export_month)))
    model = fit_forest(feats.filter(F.col("file_month") == train_month))
    save_model(model, model_path)
    export = feats.filter(F.col("file_month") == export_month)
    write_csv(export, export_path)
    return DemandTraining(export, model_path, export_path)


# ---------------------------------------------------------------- samples, exports, ingest

def first_rows_per_group(df: DataFrame, n: int, order_by: Sequence[str], by: str = "file_month") -> DataFrame:
    """The first ``n`` rows of each group in the given order (rows equal in every ordering
    column are interchangeable). Planned with a partial group limit: each task keeps at most
    ``n`` rows per group before the shuffle."""
    w = Window.partitionBy(by).orderBy(*order_by)
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def extract_sample(df: DataFrame, out_path: str, n: int = 1000) -> DataFrame:
    """Write the first ``n`` trips of every monthly file (pickup order, then every other
    column) as CSV with a header, replacing any earlier sample; return the rows read back
    with the declared schema (times keep microseconds)."""
    order = ["tpep_pickup_datetime"] + [c for c in df.columns if c not in ("tpep_pickup_datetime", "file_month")]
    sample = first_rows_per_group(df, n, order)
    write_csv(sample, out_path, partition_by="file_month")
    return read_csv(df.sparkSession, out_path, df.schema)


def export_cleaned(df: DataFrame, out_path: str) -> DataFrame:
    """Clean coordinate trips, parse both times, write one CSV folder per month (replacing
    only the months written), and read them back with the declared schema."""
    cleaned = parse_time_columns(cleaning.clean_coordinate_trips(df))
    write_csv(cleaned, out_path, partition_by="file_month", replace="partitions")
    return read_csv(df.sparkSession, out_path, cleaned.schema)


def ingest_months(df: DataFrame, table_path: str, months: Sequence[str] | None = None,
                  declared=YELLOW_TRIPS) -> DataFrame:
    """Write the chosen months of ``df`` unchanged into a Parquet table partitioned by
    file_month. Rerunning a month replaces only that month. Returns, per written month, the
    row count and the first and last pickup, read back from the table."""
    check_schema(df.schema, declared, "ingest input")
    chosen = df if months is None else df.filter(F.col("file_month").isin(*months))
    (chosen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_month").parquet(table_path))
    # The months written: one row per month, bounded by the calendar.
    written = [r[0] for r in chosen.select("file_month").distinct().collect()]
    table = df.sparkSession.read.schema(declared).parquet(table_path)
    return (table.filter(F.col("file_month").isin(*written)).groupBy("file_month")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("tpep_pickup_datetime").alias("first_pickup"),
                 F.max("tpep_pickup_datetime").alias("last_pickup")))
