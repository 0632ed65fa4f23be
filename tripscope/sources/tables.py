"""Reading the trip-domain tables with their declared schemas."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripscope.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, what: str = "input") -> None:
    """Raise SchemaMismatch unless column names (case kept), order and types agree."""
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(f"{what}: schema differs from the declared one; "
                             f"expected but absent {missing}, present but undeclared {extra}")


def check_files(spark: SparkSession, path: str, declared: StructType, at_once: int = 16) -> None:
    """Raise SchemaMismatch, naming the file, unless every Parquet file under ``path`` has the declared schema.

    Reads footers only. Columns that stand in folder names, such as ``file_month=2024-01``, count as
    columns of the files below.
    """
    files = [unquote(file) for file in spark.read.schema(declared).parquet(path).inputFiles()]

    def check(file: str) -> None:
        found = spark.read.option("basePath", path).parquet(file) if len(files) > 1 else spark.read.parquet(path)
        check_schema(found.schema, declared, file)

    with ThreadPool(at_once) as pool:
        for _ in pool.imap(check, files):
            pass


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None,
                 strict: bool = True) -> DataFrame:
    """Read Parquet with a declared schema.

    With ``strict`` the schema of one file's footer is compared with the declared one first (this
    reads metadata only, no rows) and any difference raises; ``check_files`` compares all files.
    Without a schema the file's own schema is used.
    """
    if schema is None:
        return spark.read.parquet(path)
    if strict:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str, strict: bool = True) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    return read_parquet(spark, table_path(folder, name), TABLE_SCHEMAS.get(name), strict)


def yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "yellow_trips")


def legacy_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "legacy_trips")


def demand_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "demand_requests")


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_metrics")
