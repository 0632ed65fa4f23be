"""Laws the queries must obey where no SQL states the exact result: partition invariance of
lags, quantile rank error, forest bounds and persistence, stream equals batch, CSV round trips."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tripscope import jobs
from tripscope.operators import forest
from tripscope.operators.demand import demand_features
from tripscope.operators.lags import row_lags
from tripscope.plans import features as feature_plans
from tripscope.plans import forest as forest_plans
from tripscope.plans import model_log as log_plans
from tripscope.plans import profiling, streams, cleaning as cleaning_plans, exports
from tripscope.functions.requests import validate_requests
from tripscope.operators.cleaning import clean_coordinate_trips
from tripscope.sources.tables import legacy_trips, yellow_trips


def test_lags_match_pandas_shift_for_any_partitioning(spark):
    # Totals 10, NULL, 30, 50 in order: lag_1 is 30 (fill), 10, 30 (NULL filled), 30; lag_24 is 30.
    rows = [(datetime(2024, 1, 1, 0, i), v, "m") for i, v in enumerate([10.0, None, 30.0, 50.0])]
    df = spark.createDataFrame(rows, "t timestamp_ntz, total double, g string")
    got = row_lags(df, "total", ["t"], by=["g"]).orderBy("t").select("lag_1", "lag_24").collect()
    assert [r[0] for r in got] == [30.0, 10.0, 30.0, 30.0]
    assert [r[1] for r in got] == [30.0] * 4


@pytest.mark.parametrize("parts,block", [(1, 1 << 20), (7, 24), (13, 30)])
def test_lags_independent_of_partitioning(spark, parts, block):
    import random

    rnd = random.Random(parts)
    rows = []
    for g in ("a", "b", "c"):
        for i in range(300):
            # many equal times and some exact repeats, to exercise ties
            t = datetime(2024, 1, 1) + timedelta(minutes=rnd.randint(0, 40))
            v = None if rnd.random() < 0.05 else float(rnd.randint(1, 9))
            rows.append((g, t, v))
    rows += rows[:50]
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz, total double").repartition(parts)
    got = (row_lags(df, "total", ["t", "total"], by=["g"], num_partitions=parts, block_rows=block)
           .toPandas())
    pdf = pd.DataFrame(rows, columns=["g", "t", "total"])
    pdf = pdf.sort_values(["g", "t", "total"], na_position="first", kind="mergesort")
    means = pdf.groupby("g")["total"].mean()
    exp = []
    for g, part in pdf.groupby("g"):
        part = part.copy()
        for k in (1, 24):
            part[f"lag_{k}"] = part["total"].shift(k).fillna(means[g])
        exp.append(part)
    exp = pd.concat(exp)
    key = ["g", "t", "total", "lag_1", "lag_24"]
    a = got[key].sort_values(key, na_position="first").reset_index(drop=True)
    b = exp[key].sort_values(key, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_approx_quantiles_within_rank_error(spark, root):
    folder = os.path.join(root, "sf0.01")
    approx = profiling.approx_quantiles(spark, folder).toPandas()
    cleaned = cleaning_plans.clean_trips(spark, folder).toPandas()
    for (month, feature), grp in approx.groupby(["file_month", "feature"]):
        values = cleaned.loc[cleaned.file_month == month, feature].dropna().astype(float).sort_values().to_numpy()
        n = len(values)
        for prob, value in zip(grp["prob"], grp["value"]):
            lo = (values < value).sum() + 1
            hi = (values <= value).sum()
            assert hi >= lo, (month, feature, prob, value)
            target = prob * n
            best = min(abs(r - target) for r in (lo, hi, min(max(round(target), lo), hi)))
            assert best <= 0.01 * n + 1, (month, feature, prob, value, lo, hi, n)


def test_fare_quantiles_by_hour_within_rank_error(spark, root):
    folder = os.path.join(root, "sf0.01")
    got = feature_plans.fare_quantiles_by_hour(spark, folder).toPandas()
    kept = feature_plans.clean_zone_trips(yellow_trips(spark, folder)).select(
        F.hour("tpep_pickup_datetime").alias("hour"), "fare_amount").toPandas()
    for _, row in got.iterrows():
        fares = kept.loc[kept.hour == row["hour"], "fare_amount"].sort_values().to_numpy()
        n = len(fares)
        assert row["n_trips"] == n
        lo, hi = (fares < row["fare"]).sum() + 1, (fares <= row["fare"]).sum()
        target = row["prob"] * n
        assert hi >= lo
        assert min(abs(r - target) for r in (lo, hi, min(max(round(target), lo), hi))) <= 0.01 * n + 1


def test_forest_laws(spark, root, tmp_out):
    folder = os.path.join(root, "sf0.01")
    train = yellow_trips(spark, folder).filter(F.col("file_month") == "2024-01")
    feats = demand_features(train)
    model = forest.fit_forest(feats)
    path = os.path.join(tmp_out, "forest")
    forest.save_model(model, path)
    reloaded = forest.load_model(path)
    scored = forest.predict_with(model, feats).select("predicted_demand", *forest.DEMAND_FEATURES)
    again = forest.predict_with(reloaded, feats).select("predicted_demand", *forest.DEMAND_FEATURES)
    assert sorted(scored.collect()) == sorted(again.collect())
    bounds = train.filter(F.col("total_amount").isNotNull() & ~F.isnan("total_amount")).agg(
        F.min("total_amount"), F.max("total_amount")).first()
    p = scored.agg(F.min("predicted_demand"), F.max("predicted_demand")).first()
    assert bounds[0] <= p[0] and p[1] <= bounds[1]
    per_features = scored.groupBy(*forest.DEMAND_FEATURES).agg(F.countDistinct("predicted_demand").alias("k"))
    assert per_features.filter("k > 1").count() == 0
    with pytest.raises(forest.ModelNotFound):
        forest.load_model(os.path.join(tmp_out, "absent"))


def test_forest_beats_the_mean_on_a_planted_signal(spark):
    import random

    rnd = random.Random(1)
    rows = []
    for _ in range(3000):
        h, d, c = rnd.randint(0, 23), rnd.randint(0, 6), rnd.randint(0, 9)
        peak = 1 if h in (8, 9, 10, 17, 18, 19, 20) else 0
        rows.append((h, d, c, peak, rnd.random() * 50, rnd.random() * 50, 10.0 * c + 5.0 * peak + rnd.random()))
    df = spark.createDataFrame(rows, "hour int, day_of_week int, pickup_cluster int, is_peak_hour int, "
                                     "lag_1 double, lag_24 double, total_amount double")
    model = forest.fit_forest(df)
    scored = forest.predict_with(model, df)
    err = scored.agg(F.avg((F.col("predicted_demand") - F.col("total_amount")) ** 2)).first()[0]
    var = df.agg(F.var_pop("total_amount")).first()[0]
    assert err < 0.05 * var


@pytest.fixture(scope="module")
def demand_forest(spark, root):
    """The forest that the scoring queries load."""
    importances = forest_plans.fit_demand_forest(spark, os.path.join(root, "sf0.01")).orderBy("position").collect()
    assert sum(row.importance for row in importances) == pytest.approx(1) and len(importances) == 6
    return forest_plans.demand_forest_path(spark)


def test_recommendation_laws(spark, root, demand_forest):
    folder = os.path.join(root, "sf0.01")
    rec = forest_plans.recommend_top_clusters(spark, folder, demand_forest).orderBy("rank").collect()
    assert [r["rank"] for r in rec] == list(range(1, len(rec) + 1)) and len(rec) <= 3
    preds = [r["predicted_demand"] for r in rec]
    assert preds == sorted(preds, reverse=True)
    assert len({r["pickup_cluster"] for r in rec}) == len(rec)


def test_request_validation_statuses(spark):
    # Made-up payloads for the test, one per failure kind.
    payloads = [
        '{"hour":21,"day_of_week":5,"pickup_cluster":7,"is_peak_hour":0,"lag_1":31.5,"lag_24":18}',
        '{"hour":"6","day_of_week":0,"pickup_cluster":8,"is_peak_hour":0,"lag_1":"44.25","lag_24":7,"note":"x"}',
        '{"hour":19,"day_of_week":4,"pickup_cluster":1,"is_peak_hour":1,"lag_1":12',
        '[1, 2]',
        '{"Hour":19,"day_of_week":4,"pickup_cluster":1,"is_peak_hour":1,"lag_1":12,"lag_24":63}',
        '{"hour":null,"day_of_week":4,"pickup_cluster":1,"is_peak_hour":1,"lag_1":12,"lag_24":63}',
        '{"hour":"n/a","day_of_week":4,"pickup_cluster":1,"is_peak_hour":1,"lag_1":12,"lag_24":63}',
        '{"hour":true,"day_of_week":4,"pickup_cluster":1,"is_peak_hour":1,"lag_1":12,"lag_24":63}',
        '{"hour":24,"day_of_week":4,"pickup_cluster":1,"is_peak_hour":1,"lag_1":12,"lag_24":63}',
        '{"hour":2.5,"day_of_week":4,"pickup_cluster":1,"is_peak_hour":1,"lag_1":12,"lag_24":63}',
        '{"hour":19,"day_of_week":4,"pickup_cluster":1,"is_peak_hour":1,"lag_1":1e999,"lag_24":63}',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "request_id bigint, payload string")
    got = [r["status"] for r in validate_requests(df).orderBy("request_id").collect()]
    assert got == ["valid", "valid", "bad_json", "bad_json", "missing_field", "missing_field", "bad_type",
                   "bad_type", "out_of_range", "out_of_range", "out_of_range"]


def test_served_predictions_and_hourly_choices_keep_their_laws(spark, root, demand_forest):
    folder = os.path.join(root, "sf0.01")
    served = forest_plans.served_prediction_error(spark, folder, demand_forest).collect()
    assert sum(row.n_requests for row in served) == forest_plans.score_requests(spark, folder, demand_forest).count()
    assert all(row.n_matched <= row.n_requests and abs(row.mean_predicted - row.mean_actual) <= row.mae for row in served)
    forecast = forest_plans.forecast_next_hour_clusters(spark, folder)
    hours = forest_plans.evaluate_hourly_recommendations(spark, folder, forest_plans.hourly_forest_path(spark)).collect()
    grid = feature_plans.hourly_demand_features(spark, folder)
    caught = grid.join(forecast, ["hour_start", "pickup_cluster"]).agg(F.sum("n_trips")).first()[0]
    assert sum(row.n_recommended for row in hours) == caught and sorted(row.hour for row in hours) == list(range(24))
    assert all(max(row.n_recommended, row.n_naive) <= row.n_best <= row.n_trips for row in hours)


def test_predictions_follow_from_the_features(spark, root, demand_forest):
    folder = os.path.join(root, "sf0.01")
    rows = forest_plans.predict_demand(spark, folder, demand_forest).toPandas()
    inputs = ["hour", "day_of_week", "pickup_cluster", "is_peak_hour", "lag_1", "lag_24"]
    assert (rows.groupby(inputs).predicted_demand.nunique() == 1).all()
    means = {row.pickup_cluster: row for row in forest_plans.cluster_mean_prediction(spark, folder, demand_forest).collect()}
    for cluster, part in rows.groupby("pickup_cluster"):
        assert (means[cluster].n_rows, means[cluster].predicted_demand) == (len(part), pytest.approx(part.predicted_demand.mean()))
    error = forest_plans.evaluate_demand_forest(spark, folder, demand_forest).first()
    assert 0 < error.mae <= error.rmse and error.n_rows <= len(rows)


def test_request_stream_equals_batch(spark, root, demand_forest):
    folder = os.path.join(root, "sf0.01")
    stream = streams.score_request_stream(spark, folder, demand_forest).select("request_id", "predicted_demand")
    batch = forest_plans.score_requests(spark, folder, demand_forest)
    assert sorted(stream.collect()) == sorted(batch.collect())
    assert stream.count() == stream.select("request_id").distinct().count()


def test_streams_equal_batch(spark, root):
    folder = os.path.join(root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(root, "sf0.001")
    assert sorted(streams.stream_cleaning_audit(spark, folder).collect()) == \
        sorted(cleaning_plans.cleaning_audit(spark, folder).select("file_month", "n_rows", "n_kept", "n_removed").collect())
    assert sorted(streams.stream_model_health(spark, folder).collect()) == \
        sorted(log_plans.validate_model_runs(spark, folder).collect())
    assert streams.stream_clean_trips(spark, folder).exceptAll(cleaning_plans.clean_zone_trips(spark, folder)).count() == 0
    assert cleaning_plans.clean_zone_trips(spark, folder).exceptAll(streams.stream_clean_trips(spark, folder)).count() == 0


def test_csv_export_round_trip_is_exact(spark, root, tmp_out):
    folder = os.path.join(root, "odd") if os.path.isdir(os.path.join(root, "odd")) else os.path.join(root, "sf0.001")
    df = legacy_trips(spark, folder)
    back = jobs.export_cleaned(df, os.path.join(tmp_out, "csv"))
    from tripscope.functions.timestamps import parse_time_columns
    from tripscope.operators.cleaning import clean_coordinate_trips

    want = parse_time_columns(clean_coordinate_trips(df))
    assert back.columns == want.columns
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_sample_csv_keeps_microseconds(spark, tmp_out):
    rows = [(datetime(2024, 1, 1, 0, 0, 0, 123456), " Y ", 1.0, "2024-01"), (datetime(2024, 1, 1, 0, 0, 1), None, 2.0, "2024-01"),
            (datetime(2024, 1, 1, 0, 0, 2), "", 3.0, "2024-01")]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, flag string, x double, file_month string")
    back = jobs.extract_sample(df, os.path.join(tmp_out, "sample"), n=2)
    assert sorted(back.collect()) == sorted(df.orderBy("tpep_pickup_datetime").limit(2).collect())


def test_ingest_rerun_replaces_only_its_month(spark, root, tmp_out):
    folder = os.path.join(root, "sf0.001")
    df = yellow_trips(spark, folder)
    table = os.path.join(tmp_out, "table")
    jobs.ingest_months(df, table)
    jobs.ingest_months(df, table, ["2024-02"])
    stored = spark.read.parquet(table).groupBy("file_month").count().collect()
    source = df.groupBy("file_month").count().collect()
    assert sorted(stored) == sorted(source)
    with pytest.raises(ValueError):
        jobs.ingest_months(df.withColumn("extra", F.lit(1)), table)


def test_clean_and_profile_reports_and_skips_absent_months(spark, root):
    folder = os.path.join(root, "sf0.001")
    from tripscope.session import work_dir

    result = jobs.clean_and_profile(legacy_trips(spark, folder), work_dir(spark, "cp"), ["2016-02", "1999-01"])
    assert result.skipped_months == ["1999-01"]
    assert {r[0] for r in result.comparison.select("file_month").distinct().collect()} == {"2016-02"}
    assert result.profile.count() > 0


def test_clean_and_profile_reads_its_input_once(spark, root, tmp_out):
    table = legacy_trips(spark, os.path.join(root, "sf0.001"))
    rows = table.limit(50).collect()
    rows += rows[:5] + [Row(**row.asDict() | {"fare_amount": None, "file_month": "2015-01"}) for row in rows[:3]]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), table.schema)
    result = jobs.clean_and_profile(df, tmp_out)
    assert read.value == len(rows)
    audit = {row.file_month: (row.n_rows, row.n_kept) for row in result.audit.collect()}
    assert sum(n for n, _ in audit.values()) == len(rows) and audit["2015-01"] == (3, 0)
    # The month without a kept row has an export without rows.
    assert os.path.isdir(os.path.join(result.export_path, "file_month=2015-01"))


def test_grouped_profile_aggregates_kept_rows_once(spark, root):
    kept = clean_coordinate_trips(legacy_trips(spark, os.path.join(root, "sf0.001"))).persist()
    try:
        groups = jobs.profile_months(kept, top_k=2).groups
        assert groups._jdf.queryExecution().executedPlan().toString().count("InMemoryTableScan") == 1
        found = groups.groupBy("section", "feature").agg(F.count("*").alias("n"), F.sum("value").alias("total")).collect()
        n = {(row.section, row.feature): row.n for row in found}
        total = {row.section: row.total for row in found if row.section != "value_count"}
        months = kept.select("file_month").distinct().count()
        # Only value counts are cut to the most frequent ones.
        assert n["value_count", "passenger_count"] == 2 * months < n["trips_per_weekday", "pickup_dayofweek"]
        assert total["trips_per_hour"] == total["trips_per_weekday"] == kept.count()
    finally:
        kept.unpersist()


def test_forecast_has_three_rows_per_march_hour(spark, root):
    got = forest_plans.forecast_next_hour_clusters(spark, os.path.join(root, "sf0.001"))
    per_hour = got.groupBy("hour_start").count()
    assert per_hour.count() == 31 * 24 and per_hour.filter("count != 3").count() == 0
