"""Gaps without a baseline value, dictionaries of labels, checks of every delivered file, and the trip profile."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripscope.jobs import profile_months
from tripscope.operators.cleaning import clean_coordinate_trips
from tripscope.operators.preprocessing import impute_mean, index_strings
from tripscope.operators.profile import hourly_counts
from tripscope.functions.timestamps import parse_time_columns
from tripscope.plans import exports
from tripscope.sources.tables import SchemaMismatch, legacy_trips, yellow_trips


def test_gaps_are_filled_with_the_baseline_mean(spark):
    nan = float("nan")
    base = spark.createDataFrame([(1, None, nan), (2, None, None), (None, None, nan)], "a int, b double, c double")
    data = spark.createDataFrame([(None, None, nan), (7, 3.0, 4.0)], "a int, b double, c double")
    assert sorted(map(tuple, impute_mean(base, data, ["a", "b", "c"]).collect())) == [(1.5, None, None), (7.0, 3.0, 4.0)]


def test_labels_are_indexed_by_frequency_then_text(spark):
    base = spark.createDataFrame([(x,) for x in ["N", "N", "b", "a", " N", "Y", "Y", "Y", None, None, None, None]], "flag string")
    data = spark.createDataFrame([(x,) for x in ["N", "b", "a", " N", "Y", "y", None, None]], "flag string")
    found = sorted(map(tuple, index_strings(base, data, "flag", "i").collect()), key=str)
    assert found == sorted([("Y", 0.0), ("N", 1.0), (" N", 2.0), ("a", 3.0), ("b", 4.0), ("y", 5.0), (None, 5.0), (None, 5.0)],
                           key=str)
    nothing = index_strings(base.limit(0), data, "flag", "i")
    assert {row.i for row in nothing.collect()} == {0.0}


def test_one_file_with_other_columns_is_named_and_refused(spark, root, tmp_out):
    trips = yellow_trips(spark, f"{root}/sf0.001")
    folder = f"{tmp_out}/yellow_trips.parquet"
    trips.repartition(3).write.parquet(folder)
    assert sum(row.n_rows for row in exports.ingest_monthly_trips(spark, tmp_out).collect()) == trips.count()
    trips.limit(5).drop("Airport_fee").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="(?s)part-.*Airport_fee"):
        exports.ingest_monthly_trips(spark, tmp_out)


def test_profile_holds_hourly_fares_and_a_preview(spark, root):
    trips = legacy_trips(spark, f"{root}/sf0.001")
    table = profile_months(trips, preview_rows=3).as_long_table().cache()
    expected = {(r.file_month, str(r.pickup_hour)): (r.n_trips, r.mean_fare) for r in
                hourly_counts(parse_time_columns(clean_coordinate_trips(trips))).collect()}
    for i, section in enumerate(["trips_per_hour", "mean_fare_per_hour"]):
        found = {(r.file_month, str(r.key)): r.value for r in table.where(F.col("section") == section).collect()}
        assert found == pytest.approx({key: values[i] for key, values in expected.items()})
    preview = table.where("section = 'preview'")
    assert preview.count() == 2 * 3 * (len(trips.columns) - 1)
    first = preview.where("feature = 'tpep_pickup_datetime' AND key = '1'")
    assert ({(r.file_month, r.text) for r in first.collect()} ==
            {tuple(r) for r in clean_coordinate_trips(trips).groupBy("file_month").agg(F.min("tpep_pickup_datetime")).collect()})
