"""Demand-forest queries: training, scoring, recommendation, evaluation and requests.

Queries that score take the path of a saved model and train none; a path without a model raises
``ModelNotFound``. The demand forest is the one that ``fit_demand_forest`` saves.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope import jobs
from tripscope.functions.predicates import is_number, nan_to_null
from tripscope.functions.requests import validate_requests
from tripscope.operators import demand, forest
from tripscope.operators.joins import join_small
from tripscope.operators.model_choice import candidate_errors, fit_candidates
from tripscope.operators.monitoring import r_squared
from tripscope.plans.features import GRID_END, GRID_START
from tripscope.rules import DEMAND_FEATURES
from tripscope.serving import ModelStore
from tripscope.session import work_dir
from tripscope.sources.tables import demand_requests, yellow_trips

TRAIN_MONTH = "2024-01"
SCORE_MONTH = "2024-02"
TEST_MONTH = "2024-03"
#: The month whose requests and hourly forecasts are checked against what happened.
LIVE_MONTH = GRID_START.replace(month=3)


def demand_forest_path(spark: SparkSession) -> str:
    """Where ``fit_demand_forest`` saves its forest, replacing the earlier one."""
    return work_dir(spark, "demand_forest", fresh=False)


def hourly_forest_path(spark: SparkSession) -> str:
    """Where ``forecast_next_hour_clusters`` saves its forest, replacing the earlier one."""
    return work_dir(spark, "hourly_forest", fresh=False)


def _scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    df = yellow_trips(spark, folder).filter(F.col("file_month") == SCORE_MONTH)
    return demand.demand_features(df)


def fit_demand_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the ten-tree forest; returns the importance of its features in model order."""
    trips = yellow_trips(spark, folder).filter(F.col("file_month") == TRAIN_MONTH)
    path = demand_forest_path(spark)
    forest.save_model(forest.fit_forest(demand.demand_features(trips)), path)
    n_train = trips.filter(is_number("total_amount")).count()
    rows = [(i + 1, feature, importance, n_train)
            for i, (feature, importance) in enumerate(forest.feature_importances(forest.load_model(path)))]
    return spark.createDataFrame(rows, "position int, feature string, importance double, n_train bigint")


def train_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Build features, fit and save the forest, export the next month's feature rows."""
    out = work_dir(spark, "demand_training")
    result = jobs.train_demand_model(yellow_trips(spark, folder), TRAIN_MONTH, SCORE_MONTH,
                                     f"{out}/model", f"{out}/features_csv")
    return result.features


def predict_demand(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Every scoring-month feature row with the forest's prediction."""
    model = forest.load_model(model_path)
    scored = forest.predict_with(model, _scoring_rows(spark, folder))
    return scored.select("tpep_pickup_datetime", "PULocationID", *DEMAND_FEATURES, "predicted_demand")


def cluster_mean_prediction(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Rows and mean prediction per pickup cluster over the scoring month."""
    model = forest.load_model(model_path)
    return demand.cluster_mean_prediction(forest.predict_with(model, _scoring_rows(spark, folder)))


def recommend_top_clusters(spark: SparkSession, folder: str, model_path: str, k: int = 3) -> DataFrame:
    """The three clusters with the highest mean predicted demand in the scoring month."""
    model = forest.load_model(model_path)
    return demand.recommend_clusters(forest.predict_with(model, _scoring_rows(spark, folder)), k)


def evaluate_demand_forest(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Forest error on the next month beside the error of predicting the training mean."""
    model = forest.load_model(model_path)
    train_mean = (yellow_trips(spark, folder).filter(F.col("file_month") == TRAIN_MONTH)
                  .filter(F.col("total_amount").isNotNull() & ~F.isnan("total_amount"))
                  .agg(F.avg("total_amount")).first()[0])
    test = _scoring_rows(spark, folder).filter(F.col("total_amount").isNotNull() & ~F.isnan("total_amount"))
    scored = forest.predict_with(model, test).withColumn("_mean_prediction", F.lit(train_mean).cast("double"))
    # One aggregation gives the forest's error and the error of always predicting the mean.
    e = F.col("predicted_demand") - F.col("total_amount")
    e0 = F.col("_mean_prediction") - F.col("total_amount")
    return scored.agg(F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(e * e)).alias("rmse"),
                      F.avg(F.abs(e)).alias("mae"),
                      r_squared(e, F.col("total_amount")).alias("r2"),
                      F.sqrt(F.avg(e0 * e0)).alias("baseline_rmse"))


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per distinct request: valid or the first failed check. Invalid requests
    are written with their status to a quarantine table."""
    checked = validate_requests(demand_requests(spark, folder).dropDuplicates(["request_id"]))
    out = work_dir(spark, "request_quarantine")
    checked.filter(F.col("status") != "valid").select("request_id", "received_at", "source", "client_ref",
                                                       "payload", "status").write.mode("overwrite").parquet(out)
    return checked.select("request_id", "status")


def score_requests(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """One prediction per valid distinct request."""
    model = forest.load_model(model_path)
    checked = validate_requests(demand_requests(spark, folder).dropDuplicates(["request_id"]))
    valid = checked.filter(F.col("status") == "valid")
    return forest.predict_with(model, valid).select("request_id", "predicted_demand")


def served_prediction_error(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Predictions for the live month's requests beside what trips of the same cluster, weekday and hour
    brought on average, per pickup cluster."""
    slot = ["pickup_cluster", "day_of_week", "hour"]
    live = yellow_trips(spark, folder).filter(
        (F.col("tpep_pickup_datetime") >= demand.ntz(LIVE_MONTH))
        & (F.col("tpep_pickup_datetime") < demand.ntz(LIVE_MONTH.replace(month=LIVE_MONTH.month + 1))))
    # One row per cluster, weekday and hour: bounded by the calendar and the number of clusters.
    actual = demand.with_calendar(live).groupBy(*slot).agg(F.avg(nan_to_null("total_amount")).alias("actual"))
    checked = validate_requests(demand_requests(spark, folder).dropDuplicates(["request_id"]))
    served = forest.predict_with(forest.load_model(model_path), checked.filter(F.col("status") == "valid"))
    compared = join_small(served, actual, slot, "left")
    matched = F.col("actual").isNotNull()
    return compared.groupBy("pickup_cluster").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count("actual").alias("n_matched"), F.avg("actual").alias("mean_actual"),
        F.avg(F.when(matched, F.col("predicted_demand"))).alias("mean_predicted"),
        F.avg(F.abs(F.col("predicted_demand") - F.col("actual"))).alias("mae"))


def _hourly_grid(spark: SparkSession, folder: str) -> DataFrame:
    return demand.hourly_demand_features(yellow_trips(spark, folder), GRID_START, GRID_END)


def forecast_next_hour_clusters(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Train a forest on the hourly grid before the live month, forecast every hour of that month and keep
    the three busiest clusters of each."""
    grid, split = _hourly_grid(spark, folder), demand.ntz(LIVE_MONTH)
    path = hourly_forest_path(spark)
    forest.save_model(forest.fit_forest(grid.filter(F.col("hour_start") < split), label="n_trips"), path)
    scored = forest.predict_with(forest.load_model(path), grid.filter(F.col("hour_start") >= split), output="predicted_trips")
    top = demand.top_k(scored, ["hour_start"], "predicted_trips", "pickup_cluster", k)
    return top.select("hour_start", "rank", "pickup_cluster", "predicted_trips")


def evaluate_hourly_recommendations(spark: SparkSession, folder: str, model_path: str, k: int = 3) -> DataFrame:
    """Trips that the recommended clusters caught in the live month, by hour of day, beside those of the
    clusters that were busiest a day before and of the best possible choice."""
    live = _hourly_grid(spark, folder).filter(F.col("hour_start") >= demand.ntz(LIVE_MONTH))
    scored = forest.predict_with(forest.load_model(model_path), live, output="predicted_trips")
    return demand.caught_trips(scored, {"n_recommended": "predicted_trips", "n_naive": "lag_24", "n_best": "n_trips"}, k)


def forecast_coming_day(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Trips per cluster for each hour of the day after the last recorded one, the busiest cluster first."""
    model, start = forest.load_model(model_path), GRID_END + timedelta(hours=1)
    forecast = demand.forecast_hours(_hourly_grid(spark, folder), lambda rows: forest.predict_with(model, rows, "predicted_trips"), start)
    return forecast.select("hour_start", "pickup_cluster", "lag_1", "lag_24", "predicted_trips", "rank")


def choose_demand_model(spark: SparkSession, folder: str, depths: Sequence[int] = (5, 10, 15)) -> DataFrame:
    """Errors of several demand models on the month after training and on a third; the best on the former is
    put in service."""
    months = [TRAIN_MONTH, SCORE_MONTH, TEST_MONTH]
    rows = demand.demand_features(yellow_trips(spark, folder).filter(F.col("file_month").isin(months))).checkpoint()
    candidates = fit_candidates(rows.filter(F.col("file_month") == TRAIN_MONTH), depths)
    # One row per month and candidate.
    errors = {(row.file_month, row.candidate): row.rmse for row in candidate_errors(
        rows.filter(F.col("file_month") != TRAIN_MONTH), candidates).collect()}
    judged = [name for name in candidates if errors.get((SCORE_MONTH, name)) is not None]
    if not judged:
        raise ValueError(f"no labelled trips in {SCORE_MONTH} to choose by")
    best = min(judged, key=lambda name: errors[SCORE_MONTH, name])
    store = ModelStore(spark, work_dir(spark, "chosen_demand_model"))
    store.put_in_service(best, lambda path: forest.save_model(candidates[best], path))
    return spark.createDataFrame(
        [(name, errors[SCORE_MONTH, name], errors.get((TEST_MONTH, name)), name == best) for name in candidates],
        "candidate string, choice_rmse double, test_rmse double, chosen boolean")
