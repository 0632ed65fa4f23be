"""One trip history from monthly deliveries that overlap, arrive late and hold misdated trips.

A history is a folder with three tables: ``trips``, partitioned by the month a trip took place, ``misdated``,
partitioned by delivery, and ``deliveries``, the months delivered so far. A further delivery reads and
rewrites only the months its trips took place in. Merging the same delivery again changes nothing, so a job
that died half-way is simply run again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripscope.session import checkpoint_root


@dataclass(frozen=True)
class TripHistory:
    """The history below ``path`` of trips with the columns of ``schema``, file_month among them."""

    spark: SparkSession
    path: str
    schema: StructType
    pickup: str = "tpep_pickup_datetime"

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def trips(self) -> DataFrame:
        """Every trip once, with ``trip_month``; file_month is the earliest delivery that held it."""
        return self._read("trips", StructType([*self.schema.fields, StructField("trip_month", StringType())]))

    def misdated(self) -> DataFrame:
        """Delivered rows, unchanged, whose pickup lies after their delivery or in a month never delivered."""
        return self._read("misdated", self.schema).select(self.schema.names)

    def merge(self, delivered: DataFrame) -> None:
        """Merge one or more monthly deliveries, named by file_month; earlier months come first or along.

        Rows equal in every column but file_month are one trip, also across deliveries.
        """
        checkpoint_root(self.spark)
        # One row per month: bounded by the calendar.
        months = {month for month, in delivered.select("file_month").distinct().collect()}
        known = months | {month for month, in self._read("deliveries", "file_month string").distinct().collect()}
        dated = delivered.withColumn("trip_month", F.date_format(self.pickup, "yyyy-MM"))
        sound = F.coalesce((F.col("trip_month") <= F.col("file_month")) & F.col("trip_month").isin(*known), F.lit(False))

        new = dated.where(sound)
        touched = [month for month, in new.select("trip_month").distinct().collect()]
        one_trip = [name for name in new.columns if name != "file_month"]
        merged = (self.trips().where(F.col("trip_month").isin(*touched)).unionByName(new)
                  .groupBy(*one_trip).agg(F.min("file_month").alias("file_month")).select(new.columns))
        # Written to the checkpoint folder first, as the months read are the months replaced.
        for table, rows, by in (("trips", merged.checkpoint(), "trip_month"),
                                ("misdated", dated.where(~sound).drop("trip_month"), "file_month")):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(f"{self.path}/{table}")
        self.spark.createDataFrame([(month,) for month in sorted(months)], "file_month string").coalesce(1).write.mode(
            "append").parquet(f"{self.path}/deliveries")
