"""Edge cases of the column functions and operators, on small rows built here."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tripscope.functions.calendar import day_of_week, is_peak_hour, pickup_cluster, pickup_dayofweek
from tripscope.functions.predicates import coordinate_trip_kept, outside_box
from tripscope.functions.timestamps import parse_trip_time
from tripscope.operators import cleaning, monitoring, profile
from tripscope.operators.demand import recommend_clusters
from tripscope.operators.linear import fit_least_squares, model_rows
from tripscope.operators.preprocessing import impute_mean, index_strings

NAN = float("nan")

# id, fare, distance, latitude, longitude, kept by cleaning, counted outside the box
CLEANING_CASES = [
    (1, 10.0, 2.0, 40.75, -73.98, True, False),
    (2, 200.0, 50.0, 40.49, -74.27, True, False),
    (3, 0.01, 0.01, 40.92, -73.68, True, False),
    (4, 0.0, 2.0, 40.75, -73.98, False, False),
    (5, 10.0, 0.0, 40.75, -73.98, False, False),
    (6, 200.01, 2.0, 40.75, -73.98, False, False),
    (7, 10.0, 50.01, 40.75, -73.98, False, False),
    (8, 10.0, 2.0, 0.0, 0.0, False, True),
    (9, 10.0, 2.0, None, -73.98, False, False),
    (10, 10.0, 2.0, None, 0.0, False, True),
    (11, None, 2.0, 40.75, -73.98, False, False),
    (12, NAN, 2.0, 40.75, -73.98, False, False),
]


@pytest.fixture
def cases(spark):
    return spark.createDataFrame(
        [(i, f, d, la, lo, "2016-02") for i, f, d, la, lo, _, _ in CLEANING_CASES],
        "id int, fare_amount double, trip_distance double, pickup_latitude double, pickup_longitude double, file_month string")


def test_cleaning_rule_and_box_count(cases):
    got = {r["id"]: (r["k"], r["o"]) for r in
           cases.select("id", coordinate_trip_kept().alias("k"), outside_box().alias("o")).collect()}
    for i, *_, kept, outside in CLEANING_CASES:
        assert got[i] == (kept, outside), i


def test_audit_subtracts_rather_than_counting_the_negation(cases):
    row = cleaning.cleaning_audit(cases).first()
    assert (row["n_rows"], row["n_kept"], row["n_removed"]) == (12, 3, 9)


def test_clean_twice_changes_nothing(cases):
    once = cleaning.clean_coordinate_trips(cases)
    assert sorted(once.collect()) == sorted(cleaning.clean_coordinate_trips(once).collect())


def test_rejection_reason_order(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0, 0.0), (-1.0, 1.0, 40.6, -74.0), (300.0, 1.0, 40.6, -74.0),
                                (5.0, 1.0, 10.0, -74.0), (5.0, 1.0, 40.6, -74.0)],
                               "fare_amount double, trip_distance double, pickup_latitude double, pickup_longitude double")
    reasons = [r[0] for r in cleaning.tag_rejections(df).select("reason").collect()]
    assert reasons == ["missing", "non_positive", "over_cap", "outside_box", "kept"]


def test_time_parsing(spark):
    texts = ["2016-02-29 10:00:00", "2016-02-30 10:00:00", "2016-02-01T08:30:00", "0000-00-00 00:00:00",
             "", "NULL", None, "2016-02-01 10:00", "2016-02-01 10:00:00.5", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_trip_time("t")).collect()]
    assert got[0] == datetime(2016, 2, 29, 10, 0)
    assert got[2] == datetime(2016, 2, 1, 8, 30)
    assert got[1] is None and all(v is None for v in got[3:])


def test_weekday_numberings_cluster_and_peak(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 9), 263), (datetime(2024, 1, 7, 9), 10),
                                (datetime(2024, 1, 7, 9), -3)], "ts timestamp_ntz, z int")
    rows = df.select(pickup_dayofweek("ts"), day_of_week("ts"), pickup_cluster("z")).collect()
    assert [tuple(r) for r in rows] == [(2, 0, 3), (1, 6, 0), (1, 6, 7)]
    hours = spark.createDataFrame([(h,) for h in (7, 8, 10, 11, 16, 17, 20, 21, None)], "h int")
    assert [r[0] for r in hours.select(is_peak_hour("h")).collect()] == [0, 1, 1, 0, 0, 1, 1, 0, 0]


def test_null_fraction_counts_only_null(spark):
    df = spark.createDataFrame([(1.0, "m"), (NAN, "m"), (None, "m")], "x double, file_month string")
    got = {r["feature"]: r["null_fraction"] for r in profile.null_fractions(df).collect()}
    assert got["x"] == pytest.approx(1 / 3) and got["file_month"] == 0.0


def test_correlation_reads_null_as_zero(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (None, 9.0)], "a double, b double")
    zero = profile.correlations(df, pairs=[("a", "b")], by=()).first()["corr"]
    skip = profile.correlations(df, pairs=[("a", "b")], nulls="skip", by=()).first()["corr"]
    assert zero == pytest.approx(-0.610658, abs=1e-6) and skip == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    assert profile.correlations(const, pairs=[("a", "b")], by=()).first()["corr"] is None


def test_numeric_stats_of_empty_and_all_null(spark):
    df = spark.createDataFrame([(None, "m")], "x double, file_month string")
    row = profile.numeric_stats(df).first()
    assert (row["mean"], row["min"], row["max"]) == (0.0, 0.0, 0.0)


def test_top_k_clusters_ties_to_smaller(spark):
    scored = spark.createDataFrame([(0, 5.0), (1, 9.0), (2, 9.0), (3, 1.0)], "pickup_cluster int, predicted_demand double")
    got = [(r["rank"], r["pickup_cluster"]) for r in recommend_clusters(scored).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 2), (3, 0)]


def test_imputer_does_not_truncate_integers(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    got = [r[0] for r in impute_mean(df, df, ["x"]).collect()]
    assert sorted(got) == [1.0, 1.5, 2.0]


def test_string_index_by_frequency_then_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "f string")
    probe = spark.createDataFrame([("a",), ("b",), ("c",), ("z",), (None,)], "f string")
    got = {r["f"]: r["i"] for r in index_strings(df, probe, "f", "i").collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0, "z": 3.0, None: 3.0}


def test_health_verdict(spark):
    df = spark.createDataFrame([(0.49,), (0.50,), (None,)], "r2 double").withColumn("rmse", F.lit(1.0))
    got = [tuple(r) for r in df.select(*monitoring.health_status().values()).collect()]
    assert got == [("Degraded", True), ("Healthy", False), ("Unknown", False)]


def test_drift_rule(spark):
    df = spark.createDataFrame([("b", 35.0, 60000.0), ("c", 36.0, 45000.0)], "p string, age double, income double")
    drift = {r["feature"]: r for r in monitoring.feature_drift(df, ["age", "income"], "b", "c", period="p").collect()}
    assert not drift["age"]["drifted"] and drift["income"]["drifted"]
    assert drift["income"]["rel_change"] == pytest.approx(-0.25)
    report = monitoring.drift_report(monitoring.feature_drift(df, ["age", "income"], "b", "c", period="p")).first()
    assert report["drift_detected"] and report["drifted_features"] == ["income"]
    assert "income" in report["drift_explanation"]


def test_least_squares_recovers_exact_weights_and_flags_collinearity(spark):
    rows = [(float(i), float(i % 7), float(i % 3), 2.0 + 0.5 * i - 1.5 * (i % 7) + 3.0 * (i % 3)) for i in range(50)]
    df = spark.createDataFrame(rows, "trip_distance double, fare_amount double, tip_amount double, total_amount double")
    coef = {r["term"]: r["coefficient"] for r in fit_least_squares(model_rows(df)).collect()}
    assert coef["trip_distance"] == pytest.approx(0.5) and coef["fare_amount"] == pytest.approx(-1.5)
    assert coef["tip_amount"] == pytest.approx(3.0) and coef["intercept"] == pytest.approx(2.0)
    collinear = df.withColumn("tip_amount", F.col("fare_amount") * 2)
    coef = {r["term"]: r["coefficient"] for r in fit_least_squares(model_rows(collinear)).collect()}
    assert all(v is None for v in coef.values())


def test_regression_metrics_laws(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (3.0, 3.5)], "total_amount double, prediction double")
    m = monitoring.regression_metrics(df).first()
    assert 0 <= m["mae"] <= m["rmse"] and m["r2"] <= 1
    e = [0.5, -1.0, 0.5]
    assert m["rmse"] == pytest.approx(math.sqrt(sum(x * x for x in e) / 3))
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "total_amount double, prediction double")
    assert monitoring.regression_metrics(const).first()["r2"] is None


def test_cast_double_gives_null_for_text(spark):
    df = spark.createDataFrame([("x",), ("2.5",), (None,)], "trip_distance string")
    got = [r[0] for r in cleaning.cast_double(df, ["trip_distance"]).collect()]
    assert got == [None, 2.5, None]


def test_separate_filters_compose_to_the_cleaning_rule(cases):
    composed = cleaning.filter_caps(cleaning.filter_positive(cleaning.filter_bounding_box(cleaning.drop_missing(cases))))
    assert sorted(r["id"] for r in composed.collect()) == [1, 2, 3]


def test_select_columns_ignores_case(spark):
    df = spark.createDataFrame([(1, 2.0)], "RatecodeID int, x double")
    assert cleaning.select_columns(df, ["ratecodeid"]).columns == ["RatecodeID"]
    assert cleaning.select_numeric(df).columns == ["RatecodeID", "x"]
