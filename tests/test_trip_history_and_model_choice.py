"""Merged deliveries, the choice among demand models and chained forecasts. All trips are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tripscope.operators import demand
from tripscope.operators.forest import load_model, predict_with, save_model
from tripscope.operators.lags import full_row_order, row_lags
from tripscope.operators.model_choice import candidate_errors, fit_candidates
from tripscope.operators.monitoring import error_slices
from tripscope.operators.trip_history import TripHistory

TRIP = "tpep_pickup_datetime timestamp_ntz, total_amount double, file_month string"


def test_deliveries_merge_one_by_one_as_all_at_once(spark, tmp_path):
    rows = [(datetime(2024, month, day), float(day), f"2024-0{delivery}") for month, day, delivery in [
        (1, 1, 1), (1, 1, 1), (1, 2, 1), (1, 1, 2), (1, 3, 2), (2, 1, 2), (2, 2, 3), (3, 1, 3), (3, 5, 2)]]
    rows += [(datetime(2009, 1, 1), 1.0, "2024-01"), (datetime(2024, 2, 9), float("nan"), "2024-02"),
             (datetime(2024, 2, 9), float("nan"), "2024-03"), (datetime(2024, 2, 8), None, "2024-02")]
    table = spark.createDataFrame(rows, TRIP)
    whole, steps = (TripHistory(spark, f"{tmp_path}/{name}", table.schema) for name in ("whole", "steps"))
    assert whole.trips().count() == whole.misdated().count() == 0
    whole.merge(table)
    for month in ("2024-01", "2024-02", "2024-02", "2024-03", "2024-01"):
        steps.merge(table.where(F.col("file_month") == month))
    for part in ("trips", "misdated"):
        assert_same(getattr(whole, part)().toPandas(), getattr(steps, part)().toPandas())
    kept = sorted((row.tpep_pickup_datetime.month, row.tpep_pickup_datetime.day, row.file_month) for row in steps.trips().collect())
    assert kept == [(1, 1, "2024-01"), (1, 2, "2024-01"), (1, 3, "2024-02"), (2, 1, "2024-02"), (2, 2, "2024-03"),
                    (2, 8, "2024-02"), (2, 9, "2024-02"), (3, 1, "2024-03")]
    assert sorted(row.file_month for row in steps.misdated().collect()) == ["2024-01", "2024-02"]


def test_lags_carry_only_the_columns_that_are_kept(spark):
    rows = spark.range(300).select((F.col("id") % 2).alias("month"), (F.col("id") * 7 % 11).alias("at"), "id",
                                   F.col("id").cast("double").alias("total"), F.lit("x").alias("note"))
    whole, slim = (row_lags(rows, "total", full_row_order(rows, "at"), by=["month"], keep=keep) for keep in (None, ["id"]))
    assert set(slim.columns) == {"month", "id", "total", "lag_1", "lag_24"}
    assert_same(whole.select(*slim.columns).toPandas(), slim.toPandas())


def test_candidates_keep_their_errors_once_saved(spark, tmp_path):
    draw = np.random.default_rng(5)
    rows = [(f"2024-0{1 + i % 2}", *map(float, x), float(3 * x[0] + x[1])) for i, x in enumerate(draw.uniform(size=(400, 2)))]
    table = spark.createDataFrame([*rows, ("2024-02", 1.0, 1.0, None)], "file_month string, x double, y double, total_amount double")
    candidates = fit_candidates(table.where("file_month = '2024-01'"), depths=(2,), features=["x", "y"])
    assert list(candidates) == ["mean", "linear", "forest_2"]
    errors = {row.candidate: row.rmse for row in candidate_errors(table, candidates).where("file_month = '2024-02'").collect()}
    labels = {month: np.array([row[3] for row in rows if row[0] == month]) for month in ("2024-01", "2024-02")}
    assert errors["linear"] < 1e-6 < errors["forest_2"] < errors["mean"]
    assert errors["mean"] == pytest.approx(np.sqrt(((labels["2024-02"] - labels["2024-01"].mean()) ** 2).mean()))
    for name, model in candidates.items():
        save_model(model, f"{tmp_path}/{name}")
        scored = predict_with(load_model(f"{tmp_path}/{name}"), table.where("file_month = '2024-02' AND total_amount IS NOT NULL"))
        found = scored.agg(F.sqrt(F.avg((F.col("predicted_demand") - F.col("total_amount")) ** 2))).first()[0]
        assert found == pytest.approx(errors[name], abs=1e-9)
    with pytest.raises(ValueError):
        fit_candidates(table.where("total_amount IS NULL"), features=["x", "y"])


def test_forecasts_build_on_the_hour_before(spark):
    start = datetime(2024, 4, 1)
    rows = [(start - timedelta(hours=h), c, 10 * c + h) for h in range(1, 30) for c in range(3)]
    recorded = spark.createDataFrame(rows, "hour_start timestamp_ntz, pickup_cluster int, n_trips long")
    found = demand.forecast_hours(recorded, lambda asked: asked.withColumn(
        "predicted_trips", F.col("lag_1") / 2 + F.col("lag_24") + F.col("hour")), start, hours=3).collect()
    latest = {c: 10 * c + 1.0 for c in range(3)}
    for step in range(3):
        hour = {row.pickup_cluster: row for row in found if row.hour_start == start + timedelta(hours=step)}
        for c in range(3):
            expected = latest[c] / 2 + 10 * c + 24 - step + step
            assert (hour[c].lag_1, hour[c].lag_24, hour[c].predicted_trips) == (latest[c], 10 * c + 24 - step, expected)
            latest[c] = expected
        assert [hour[c].rank for c in range(3)] == [3, 2, 1]
    with pytest.raises(ValueError):
        demand.forecast_hours(recorded, lambda asked: asked, start, hours=25)


def test_slices_without_error_have_no_share(spark):
    rows = [("a", 1, 2.0, 2.0), ("a", None, 2.0, 2.0), ("b", 1, 5.0, 2.0), ("b", None, 1.0, 2.0), ("b", None, 3.0, 2.0)]
    scored = spark.createDataFrame(rows, "file_month string, kind int, prediction double, total_amount double")
    found = {(row.file_month, row.slice): row for row in error_slices(scored, {"kind": F.col("kind")}).collect()}
    assert found["a", 1.0].error_share is None and found["a", None].rmse == 0
    assert (found["b", None].n_rows, found["b", None].bias, found["b", None].rmse) == (2, 0, 1)
    assert found["b", 1.0].error_share == pytest.approx(9 / 11)
