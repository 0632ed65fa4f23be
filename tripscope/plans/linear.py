"""Least-squares model of total_amount: fits, scoring, error, drift and verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripscope import jobs
from tripscope.functions.calendar import pickup_cluster, pickup_hour
from tripscope.operators import monitoring
from tripscope.operators.forest import load_model, save_model
from tripscope.operators.joins import join_small
from tripscope.operators.linear import LinearModel, fit_least_squares, model_rows, predict, predict_by
from tripscope.operators.profile import numeric_columns
from tripscope.operators.planned_regression import evaluate_planned, fit_planned_regression
from tripscope.rules import HEALTH, LINEAR_FEATURES, LINEAR_LABEL
from tripscope.serving import ModelStore
from tripscope.serving import retrain_when_degraded as keep_model_healthy
from tripscope.session import work_dir
from tripscope.sources.tables import yellow_trips

BASELINE = "2024-01"
CURRENT = "2024-02"
MODEL_COLUMNS = [*LINEAR_FEATURES, LINEAR_LABEL]


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return model_rows(yellow_trips(spark, folder))


def _baseline_model(spark: SparkSession, folder: str) -> LinearModel:
    rows = _rows(spark, folder).filter(F.col("file_month") == BASELINE)
    return LinearModel.from_table(fit_least_squares(rows))


def fit_linear_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: least-squares coefficients of total_amount on distance, fare, tip."""
    return fit_least_squares(_rows(spark, folder), by=["file_month"]).select("file_month", "term", "coefficient")


def initial_training(spark: SparkSession, folder: str) -> DataFrame:
    """Scenario one on the baseline month: statistics, feature plan and a saved model;
    returns the model's coefficients."""
    result = jobs.initial_training(yellow_trips(spark, folder), BASELINE, work_dir(spark, "linear_total"))
    return result.coefficients


def score_linear_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """The next month's complete trips scored with the baseline model."""
    model = _baseline_model(spark, folder)
    holdout = _rows(spark, folder).filter(F.col("file_month") == CURRENT)
    return predict(holdout.select(*MODEL_COLUMNS), model)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the baseline model on every monthly file."""
    model = _baseline_model(spark, folder)
    return monitoring.regression_metrics(predict(_rows(spark, folder), model), by=["file_month"])


def validate_model(spark: SparkSession, folder: str) -> DataFrame:
    """For each later month, whether the baseline model is still healthy."""
    model = _baseline_model(spark, folder)
    later = _rows(spark, folder).filter(F.col("file_month") > BASELINE)
    metrics = monitoring.regression_metrics(predict(later, model), by=["file_month"])
    return (metrics.withColumns(monitoring.health_status("r2", "rmse", HEALTH))
            .withColumn("evaluation_summary", monitoring.evaluation_summary("r2", HEALTH))
            .select("file_month", "r2", "model_health_status", "requires_retraining", "evaluation_summary"))


def monitor_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scenario two: error on the next month, drift of the model columns and the verdict."""
    df = yellow_trips(spark, folder)
    model = _baseline_model(spark, folder)
    return jobs.monitor_model(df, model, BASELINE, CURRENT).report


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Walk forward: fit on each month, evaluate on the next month present."""
    rows = _rows(spark, folder)
    coefficients = fit_least_squares(rows, by=["file_month"]).checkpoint(eager=True)
    # Months come from the table, so that one without model rows still has its place in the walk.
    months = (yellow_trips(spark, folder).select("file_month").distinct()
              .join(coefficients.select("file_month", "n_rows").distinct(), "file_month", "left"))
    nxt = Window.orderBy("file_month")
    pairs = (months.withColumns({"test_month": F.lead("file_month").over(nxt), "n_test": F.lead("n_rows").over(nxt)})
             .filter(F.col("test_month").isNotNull())
             .select(F.col("file_month").alias("train_month"), "test_month", F.coalesce("n_rows", F.lit(0)).alias("n_train"),
                     F.coalesce("n_test", F.lit(0)).alias("n_test")))
    tagged = join_small(rows, pairs.select("train_month", F.col("test_month").alias("file_month")),
                        on="file_month")
    scored = predict_by(tagged, coefficients, LINEAR_FEATURES, ["train_month"], ["file_month"])
    metrics = monitoring.regression_metrics(scored, by=["train_month"])
    return (pairs.join(metrics, on="train_month", how="left")
            .withColumns(monitoring.health_status("r2", "rmse", HEALTH))
            .select("train_month", "test_month", "n_train", "n_test", "rmse", "r2", "mae",
                    "model_health_status", "requires_retraining"))


def retrain_when_degraded(spark: SparkSession, folder: str) -> DataFrame:
    """One model in service month after month, replaced whenever it is found degraded."""
    return keep_model_healthy(yellow_trips(spark, folder), ModelStore(spark, work_dir(spark, "linear_in_service")))


def train_on_feature_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Error, on every month, of a model whose features the plan prepares; incomplete trips count too."""
    trips, path = yellow_trips(spark, folder), work_dir(spark, "planned_linear_total")
    save_model(fit_planned_regression(trips.filter(F.col("file_month") == BASELINE)), path)
    return evaluate_planned(load_model(path), trips)


def explain_model_error(spark: SparkSession, folder: str) -> DataFrame:
    """Where the baseline model goes wrong in each month: by hour, pickup cluster, payment type, rate code and
    whole miles."""
    scored = predict(_rows(spark, folder), _baseline_model(spark, folder))
    return monitoring.error_slices(scored, {
        "hour": pickup_hour(), "pickup_cluster": pickup_cluster(), "payment_type": F.col("payment_type"),
        "RatecodeID": F.col("RatecodeID"), "miles": F.floor("trip_distance")})


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline and current means of the four model columns and their drift flags."""
    return monitoring.feature_drift(_rows(spark, folder), MODEL_COLUMNS, BASELINE, CURRENT)


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """One drift report for the baseline and current months."""
    return monitoring.drift_report(monitoring.feature_drift(_rows(spark, folder), MODEL_COLUMNS, BASELINE, CURRENT))


def month_over_month_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of every numeric column between consecutive monthly files, raw rows."""
    df = yellow_trips(spark, folder)
    return monitoring.consecutive_drift(df, numeric_columns(df))
