"""CSV export and re-import that round-trips values exactly.

Spark's CSV defaults lose information: times are cut to milliseconds, leading and trailing
spaces of text are trimmed on write, and schemas are inferred on read. These helpers pin a
microsecond time format, keep spaces, write NULL and empty text distinguishably, and read
back with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Time layouts used in exported CSV: ISO date and time with six fractional digits.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_COMMON = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "escapeQuotes": "true",
    "escape": '"',
}


def write_csv(df: DataFrame, path: str, partition_by=None, replace: str = "all") -> None:
    """Write ``df`` as CSV with a header.

    ``replace="all"`` overwrites the whole folder; ``replace="partitions"`` (with
    ``partition_by``) replaces only the partitions present in ``df`` and leaves the others.
    NULL is written as an empty field and empty text as a quoted empty string.
    """
    writer = df.write.mode("overwrite").options(**_COMMON).option("emptyValue", '""')
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
        if replace == "partitions":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | None = None,
             line_breaks: bool = True) -> DataFrame:
    """Read CSV with a header; with a schema nothing is inferred (no extra scan).

    Fields may hold line breaks, so each file is read by one task; files known to have none are split
    with ``line_breaks=False``. Only an empty field without quotes is NULL: the reader gives it the text
    of ``nullValue``, which no other field has."""
    reader = (spark.read.options(**_COMMON).option("multiLine", str(line_breaks).lower())
              .option("nullValue", "\u0001NULL\u0001"))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names of one CSV file, in the file's order; only its first line is read."""
    return tuple(spark.read.options(**_COMMON).csv(path).columns)
