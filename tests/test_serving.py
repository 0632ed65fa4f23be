"""Models in service, features prepared by a plan, and learnt pickup clusters. All trips are made up."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.operators import demand
from tripscope.operators.forest import ModelNotFound, load_model, save_model
from tripscope.operators.linear import LinearModel
from tripscope.operators.pickup_clusters import PickupClusters, cluster_trips, learn_pickup_clusters
from tripscope.operators.planned_regression import evaluate_planned, fit_planned_regression, predict_planned
from tripscope.plans import forest, streams
from tripscope.serving import ModelStore, retrain_when_degraded

TRIP = "file_month string, trip_distance double, fare_amount double, tip_amount double, total_amount double"


def trips(month: str, price: float, seed: int, count: int = 80) -> list[tuple]:
    draw = np.random.default_rng(seed)
    rows = draw.uniform(1, 20, size=(count, 3)).round(2)
    return [(month, *map(float, row), float(price * row[0] + row[1] + row[2] + draw.normal())) for row in rows]


def test_store_keeps_versions_and_names_the_one_in_service(spark, tmp_path):
    store = ModelStore(spark, f"{tmp_path}/store")
    with pytest.raises(ModelNotFound):
        store.in_service()
    first = store.put_in_service("a", lambda path: LinearModel(("x",), (1.0,), 0.0).save(spark, path))
    second = store.put_in_service("b", lambda path: LinearModel(("x",), (2.0,), 0.0).save(spark, path))

    def fails(path: str) -> None:
        raise OSError("disk full")

    with pytest.raises(OSError):
        store.put_in_service("c", fails)
    assert store.in_service() == second and [row.version for row in store.history().orderBy("number").collect()] == ["a", "b"]
    assert [LinearModel.load(spark, path, ["x"]).weights for path in (first, second)] == [(1.0,), (2.0,)]


def test_one_change_of_prices_replaces_the_model_once(spark, tmp_path):
    months = [("2024-01", 2), ("2024-02", 2), ("2024-03", 9), ("2024-04", 9), ("2024-05", 9)]
    rows = [row for i, (month, price) in enumerate(months) for row in trips(month, price, i)]
    odd = [("2024-02", None, 1.0, 1.0, 1.0), ("2024-02", 1.0, 1.0, 1.0, math.nan), ("2024-06", None, 1.0, 1.0, 1.0)]
    store = ModelStore(spark, f"{tmp_path}/store")
    found = retrain_when_degraded(spark.createDataFrame(rows + odd, TRIP), store).collect()
    assert [(row.file_month, row.model_month, row.retrained) for row in found] == [
        ("2024-02", "2024-01", False), ("2024-03", "2024-01", True), ("2024-04", "2024-03", False), ("2024-05", "2024-03", False)]
    assert [row.model_health_status for row in found] == ["Healthy", "Degraded", "Healthy", "Healthy"]

    def fit(month: str) -> np.ndarray:
        data = np.array([row[1:] for row in rows if row[0] == month])
        return np.linalg.lstsq(np.c_[data[:, :3], np.ones(len(data))], data[:, 3], rcond=None)[0]

    for row in found:
        data = np.array([r[1:] for r in rows if r[0] == row.file_month])
        error = np.c_[data[:, :3], np.ones(len(data))] @ fit(row.model_month) - data[:, 3]
        assert (row.rmse, row.mae, row.r2) == pytest.approx(
            (np.sqrt((error ** 2).mean()), np.abs(error).mean(), 1 - (error ** 2).mean() / data[:, 3].var()))
    served = LinearModel.load(spark, store.in_service())
    assert [*served.weights, served.intercept] == pytest.approx(fit("2024-03"))
    nothing = retrain_when_degraded(spark.createDataFrame(odd, TRIP), ModelStore(spark, f"{tmp_path}/none"))
    assert nothing.count() == 0


def test_saved_plan_and_model_score_incomplete_trips(spark, tmp_path):
    rows = trips("2024-01", 2, 7) + trips("2024-02", 2, 8)
    rows += [("2024-01", None, 5.0, 1.0, 20.0), ("2024-02", math.nan, 5.0, None, 20.0), ("2024-02", 1.0, 1.0, 1.0, None)]
    table = spark.createDataFrame(rows, TRIP).withColumn("tip_amount", F.col("tip_amount").cast("decimal(9,2)").cast("double"))
    save_model(fit_planned_regression(table.where("file_month = '2024-01'")), f"{tmp_path}/model")
    model = load_model(f"{tmp_path}/model")

    data = np.array([[math.nan if x is None else x for x in row[1:]] for row in rows if row[0] == "2024-01"])
    means = np.nanmean(data, axis=0)

    def prepared(part: np.ndarray) -> np.ndarray:
        return np.c_[np.where(np.isnan(part[:, :3]), means[:3], part[:, :3]), np.ones(len(part))]

    weights = np.linalg.lstsq(prepared(data), data[:, 3], rcond=None)[0]
    later = np.array([[math.nan if x is None else x for x in row[1:]] for row in rows if row[0] == "2024-02"])
    scored = predict_planned(model, table.where("file_month = '2024-02'")).toPandas()
    assert sorted(scored.prediction) == pytest.approx(sorted(prepared(later) @ weights))
    report = {row.file_month: row for row in evaluate_planned(model, table).collect()}
    assert [(report[m].n_rows, report[m].n_filled) for m in sorted(report)] == [(81, 1), (81, 1)]
    with pytest.raises(ValueError):
        fit_planned_regression(spark.createDataFrame([("m", 1.0, None, 2.0, 3.0)] * 3, TRIP))


def test_planned_model_is_evaluated_in_one_pass(spark, tmp_path):
    rows = trips("2024-01", 2, 7) + [("2024-02", None, 5.0, 1.0, 20.0)] * 2 + [(None, 1.0, 5.0, 1.0, 20.0), ("2024-03", 1.0, 5.0, 1.0, None)]
    spark.createDataFrame(rows, TRIP).write.parquet(f"{tmp_path}/trips")
    table = spark.read.parquet(f"{tmp_path}/trips")
    report = evaluate_planned(fit_planned_regression(table.where("file_month = '2024-01'")), table)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "UDF" not in plan
    # Repeats count each time; a trip without a month and a month without a label have no line.
    found = {row.file_month: row for row in report.collect()}
    assert {month: (row.n_rows, row.n_filled) for month, row in found.items()} == {"2024-01": (80, 0), "2024-02": (2, 2)}
    assert found["2024-02"].r2 is None and found["2024-02"].mae == pytest.approx(found["2024-02"].rmse)


def test_planned_model_of_features_that_depend_on_each_other(spark):
    rows = [(month, a, 2 * a, tip, 3 * a + tip + 1) for month, a, _, tip, _ in trips("2024-01", 2, 7)]
    table = spark.createDataFrame(rows, TRIP)
    scored = predict_planned(fit_planned_regression(table), table).toPandas()
    assert scored.prediction.tolist() == pytest.approx(scored.total_amount.tolist(), abs=0.01)


def test_planted_pickup_clusters_are_found(spark, tmp_path):
    draw = np.random.default_rng(3)
    planted = [(40.5 + i / 20, -74.2 + (i * 7 % 10) / 20) for i in range(10)]
    rows = [(float(y + dy), float(x + dx), float(i) if i else None) for i, (y, x) in enumerate(planted)
            for dy, dx in draw.normal(size=(100 - 5 * i, 2)) / 1000]
    schema = "pickup_latitude double, pickup_longitude double, total_amount double"
    result = cluster_trips(spark.createDataFrame(rows, schema), str(tmp_path))
    found = result.report.orderBy("pickup_cluster").collect()
    assert [row.n_trips for row in found] == [100 - 5 * i for i in range(10)]
    assert [row.mean_total for row in found] == [None, *map(float, range(1, 10))]
    assert all(abs(row[1] - y) < 0.001 and abs(row[2] - x) < 0.001 for row, (y, x) in zip(found, planted))
    assert PickupClusters.load(spark, result.centres_path) == result.clusters
    assert spark.read.parquet(result.trips_path).count() == len(rows)

    few = spark.createDataFrame([(1.0, 1.0, 1.0)] * 3 + [(2.0, 2.0, 1.0)], schema)
    assert learn_pickup_clusters(few).centres == ((1.0, 1.0), (2.0, 2.0))
    assert cluster_trips(few.limit(0), f"{tmp_path}/none").report.count() == 0


def test_scoring_without_a_model_says_so(spark, root, tmp_path):
    folder, path = os.path.join(root, "sf0.001"), f"{tmp_path}/no-model"
    for query in (forest.predict_demand, forest.cluster_mean_prediction, forest.recommend_top_clusters,
                  forest.evaluate_demand_forest, forest.score_requests, forest.served_prediction_error,
                  forest.evaluate_hourly_recommendations, streams.score_request_stream):
        with pytest.raises(ModelNotFound):
            query(spark, folder, path)


def test_caught_trips_on_a_small_grid(spark):
    rows = [(h, h % 2, c, n, s) for h, counts in enumerate([(5, 1, 9, 0), (2, 2, 2, 7), (0, 0, 0, 0)])
            for c, (n, s) in enumerate(zip(counts, (3, 3, 1, 2)))]
    grid = spark.createDataFrame(rows, "hour_start int, hour int, pickup_cluster int, n_trips long, score int")
    found = demand.caught_trips(grid, {"n_chosen": "score", "n_best": "n_trips"}, k=2).orderBy("hour").collect()
    assert [tuple(row) for row in found] == [(0, 15, 6, 14), (1, 13, 4, 9)]
