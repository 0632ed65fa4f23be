"""Constant columns, strict JSON, clock hours, scales of features, and exports that keep every value."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tripscope.functions.calendar import clock_hour
from tripscope.functions.requests import is_json_object
from tripscope.operators.linear import fit_least_squares
from tripscope.operators.monitoring import health_status, regression_metrics
from tripscope.operators.profile import pearson
from tripscope.sources.csv import read_csv, write_csv
from tripscope.streaming.jobs import StreamPaths, hourly_demand_stream


def test_constant_label_has_no_r_squared(spark):
    df = spark.range(997).repartition(7).select(F.lit(3.53).alias("total_amount"), (F.col("id") / 100).alias("prediction"))
    row = regression_metrics(df).withColumns(health_status()).first()
    assert row.r2 is None and row.model_health_status == "Unknown"
    assert df.agg(pearson(F.col("total_amount"), F.col("prediction"))).first()[0] is None


@pytest.mark.parametrize("text, expected", [
    ('{"hour": 3}', True), (' {"a": {"b": [1]}} ', True), ('{"hour": 3} x', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ("{'hour': 3}", False), ('{"a":1}] x', False), ('{"a":1}} x', False), ("[1]", False), ("", False)])
def test_payload_is_one_json_object(spark, text, expected):
    df = spark.createDataFrame([(text,)], "payload string")
    assert df.select(is_json_object(F.col("payload"))).first()[0] is expected


def test_clock_hour_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(datetime(2024, 3, 10, 2, 30, 5, 7),)], "t timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(clock_hour("t")).first()[0] == datetime(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_least_squares_with_features_of_very_different_scale(spark):
    df = spark.range(1000).select((F.rand(1) * 1e7).alias("a"), F.rand(2).alias("b"), F.rand(3).alias("c"))
    df = df.withColumn("y", F.expr("2e-6 * a + 3 * b - c + 5")).cache()
    found = {r.term: r.coefficient for r in fit_least_squares(df, ["a", "b", "c"], "y").collect()}
    assert found == pytest.approx({"a": 2e-6, "b": 3, "c": -1, "intercept": 5}, rel=1e-6)


def test_csv_keeps_empty_text_and_line_breaks(spark, tmp_out):
    rows = [(1, ""), (2, None), (3, 'two\nlines, "quoted"'), (4, "back\\slash\\"), (5, " x ")]
    df = spark.createDataFrame(rows, "id int, text string")
    write_csv(df, f"{tmp_out}/csv")
    assert sorted(tuple(r) for r in read_csv(spark, f"{tmp_out}/csv", df.schema).collect()) == rows


def test_stream_takes_a_backlog_in_one_batch(spark, tmp_out):
    trips = spark.range(40).select(F.lit(5).alias("PULocationID"),
                                   F.expr("TIMESTAMP_NTZ '2024-01-01 10:20:00'").alias("tpep_pickup_datetime"))
    trips.repartition(5).write.parquet(f"{tmp_out}/in")
    paths = StreamPaths(f"{tmp_out}/in", f"{tmp_out}/out", f"{tmp_out}/progress")
    query = hourly_demand_stream(spark, paths, trips.schema)
    assert sum(1 for p in query.recentProgress if p["numInputRows"]) == 1
