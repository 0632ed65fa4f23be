"""Monthly CSV deliveries as one typed table.

Every month comes as one or more CSV files with a header. Columns move, appear and vanish between
deliveries, so each file's own header says which field is which; types come from a declared schema and
are never inferred.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripscope.functions.timestamps import parse_time_columns
from tripscope.sources.csv import header, read_csv

log = logging.getLogger("tripscope")

#: Headers read at a time; each is a short job of its own.
HEADERS_AT_ONCE = 8


@dataclass(frozen=True)
class MonthlyLoad:
    trips: DataFrame
    skipped_months: list[str]   # chosen, but without files


def files_below(spark: SparkSession, path: str) -> list[str]:
    """The files at ``path`` that are not empty; none if it does not exist. Their content is not read."""
    try:
        return [row.path for row in spark.read.format("binaryFile").load(path).select("path").collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _with_layout(spark: SparkSession, files: list[str], names: Sequence[str], declared: StructType,
                 line_breaks: bool) -> DataFrame:
    """Files whose header is ``names``, with the declared columns in the declared order."""
    known = {field.name.lower(): field for field in declared}
    found = [known.get(name.strip().lower()) for name in names]
    own = StructType([StructField(name, field.dataType if field else StringType()) for name, field in zip(names, found)])
    numbered = read_csv(spark, files, own, line_breaks).toDF(*[f"_{i}" for i in range(len(names))])
    place = {field.name: i for i, field in enumerate(found) if field}
    return numbered.select(*[
        (F.col(f"_{place[field.name]}") if field.name in place else F.lit(None).cast(field.dataType)).alias(field.name)
        for field in declared])


def load_monthly_csv(spark: SparkSession, paths: Mapping[str, str], declared: StructType,
                     months: Sequence[str] | None = None, time_columns: Sequence[str] = (),
                     line_breaks: bool = True, nrows: int = 0) -> MonthlyLoad:
    """Load the CSV files of the chosen months (default: all of ``paths``) into one table.

    ``paths`` maps a month to its file or folder. Columns are matched by the name in each file's header,
    whatever their order, letter case or surrounding spaces; a declared column that a file lacks is NULL
    for its rows, and an undeclared one is left out. Text in ``time_columns`` becomes a ``timestamp_ntz``,
    NULL unless it names a real time. ``file_month`` is the month whose files held the row. Rows are
    neither cleaned nor removed. A value that does not fit its declared type is NULL.

    For a quick look, ``nrows`` keeps that many rows of each month, whichever come first.

    A chosen month without files, or with empty ones only, is logged, skipped and returned; one that ``paths`` doesn't know has none.
    """
    chosen = list(paths) if months is None else list(dict.fromkeys(months))
    nothing = spark.createDataFrame([], declared)
    tables, skipped = [], []
    for month in chosen:
        files = files_below(spark, paths[month]) if month in paths else []
        if not files:
            log.warning("month %s has no files; skipped", month)
            skipped.append(month)
            continue
        layouts = defaultdict(list)
        with ThreadPool(HEADERS_AT_ONCE) as pool:
            for file, names in zip(files, pool.map(lambda file: header(spark, file), files)):
                layouts[names].append(file)
        # A file of blank lines has no header and no rows.
        rows = reduce(DataFrame.unionAll, [_with_layout(spark, group, names, declared, line_breaks)
                                           for names, group in layouts.items() if names], nothing)
        tables.append((rows.limit(nrows) if nrows else rows).withColumn("file_month", F.lit(month)))
    trips = reduce(DataFrame.unionAll, tables, nothing.withColumn("file_month", F.lit("")))
    return MonthlyLoad(parse_time_columns(trips, time_columns), skipped)
