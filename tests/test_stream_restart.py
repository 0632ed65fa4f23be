"""A stream stopped and restarted on the same checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripscope.operators.cleaning import cleaning_audit, clean_zone_trips
from tripscope.schemas import LEGACY_TRIPS, YELLOW_TRIPS
from tripscope.sources.tables import legacy_trips, yellow_trips
from tripscope.streaming import jobs


def _split(df, folder: str) -> list[str]:
    """Write the rows as two Parquet files that arrive one after the other."""
    first = df.filter(F.col("file_month") == F.lit(df.select(F.min("file_month")).first()[0]))
    rest = df.exceptAll(first)
    paths = []
    for i, part in enumerate((first, rest)):
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(src: str, dst: str) -> None:
    """Move one written file into the watched folder (an arrival)."""
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src, name), os.path.join(dst, f"{os.path.basename(src)}-{name}"))


def test_clean_trips_stream_survives_restart(spark, root, tmp_out):
    df = yellow_trips(spark, os.path.join(root, "sf0.001"))
    parts = _split(df, os.path.join(tmp_out, "staged"))
    watched = os.path.join(tmp_out, "incoming")
    paths = jobs.StreamPaths(watched, os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ckpt"))
    _arrive(parts[0], watched)
    jobs.clean_trips_stream(spark, paths, YELLOW_TRIPS)
    jobs.clean_trips_stream(spark, paths, YELLOW_TRIPS)  # a restart with nothing new
    _arrive(parts[1], watched)
    jobs.clean_trips_stream(spark, paths, YELLOW_TRIPS)
    out = spark.read.schema(YELLOW_TRIPS).parquet(paths.output)
    want = clean_zone_trips(df)
    assert out.count() == want.count()
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_cleaning_audit_stream_survives_restart(spark, root, tmp_out):
    df = legacy_trips(spark, os.path.join(root, "sf0.001"))
    parts = _split(df, os.path.join(tmp_out, "staged"))
    watched = os.path.join(tmp_out, "incoming")
    paths = jobs.StreamPaths(watched, os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ckpt"))
    _arrive(parts[0], watched)
    jobs.cleaning_audit_stream(spark, paths, LEGACY_TRIPS)
    _arrive(parts[1], watched)
    jobs.cleaning_audit_stream(spark, paths, LEGACY_TRIPS)
    got = sorted(spark.read.parquet(paths.output).select("file_month", "n_rows", "n_kept", "n_removed").collect())
    assert got == sorted(cleaning_audit(df).collect())
