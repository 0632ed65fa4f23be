"""Monthly CSV files with changing headers load into one table. All trips are made up."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from tripscope.sources.csv import write_csv
from tripscope.sources.monthly import load_monthly_csv

DECLARED = StructType().add("VendorID", "integer").add("pickup", "string").add("flag", "string").add("fare", "double")


@pytest.fixture
def paths(spark, tmp_path):
    """January in declared order; February in two files with headers of their own; March only an empty one; April absent."""
    rows = [(1, "2016-01-05 10:00:00", "N", 5.5), (None, "2016-02-30 10:00:00", "", float("nan")),
            (3, None, ' two\nlines, "quoted" ', None), (3, "2016-01-05T10:00:00", "N", -0.1)]
    write_csv(spark.createDataFrame(rows, DECLARED), f"{tmp_path}/january")
    (tmp_path / "february").mkdir()
    (tmp_path / "february" / "a.csv").write_text('fare,flag,extra\n1.25,Y,9\n2.5,,8\n')
    (tmp_path / "february" / "b.csv").write_text(' vendorid,"FLAG"\n7,x\n')
    (tmp_path / "march").mkdir()
    (tmp_path / "march" / "a.csv").write_text("")
    return {month: f"{tmp_path}/{month}" for month in ("january", "february", "march", "april")}


def test_columns_follow_each_files_header(spark, paths):
    load = load_monthly_csv(spark, paths, DECLARED, time_columns=["pickup"])
    assert load.skipped_months == ["march", "april"]
    assert load.trips.dtypes == [("VendorID", "int"), ("pickup", "timestamp_ntz"), ("flag", "string"),
                                 ("fare", "double"), ("file_month", "string")]
    noon = datetime(2016, 1, 5, 10)
    assert sorted(map(str, map(tuple, load.trips.collect()))) == sorted(map(str, [
        (1, noon, "N", 5.5, "january"), (None, None, "", float("nan"), "january"),
        (3, None, ' two\nlines, "quoted" ', None, "january"), (3, noon, "N", -0.1, "january"),
        (None, None, "Y", 1.25, "february"), (None, None, None, 2.5, "february"), (7, None, "x", None, "february")]))


def test_chosen_months_and_quick_looks(spark, paths):
    assert load_monthly_csv(spark, paths, DECLARED, ["february", "may"]).skipped_months == ["may"]
    assert load_monthly_csv(spark, paths, DECLARED, ["february", "february"]).trips.count() == 3
    few = load_monthly_csv(spark, paths, DECLARED, nrows=2).trips.groupBy("file_month").count()
    assert {row.file_month: row["count"] for row in few.collect()} == {"january": 2, "february": 2}
    nothing = load_monthly_csv(spark, paths, DECLARED, ["april"], time_columns=["pickup"])
    assert nothing.trips.count() == 0 and nothing.trips.schema["pickup"].dataType.simpleString() == "timestamp_ntz"
