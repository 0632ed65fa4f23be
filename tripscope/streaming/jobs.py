"""Streaming versions of the cleaning, counting, model-health and scoring jobs.

Every job reads files as they arrive with a declared schema, keeps its progress and state in
a checkpoint folder, and writes to a sink that survives restarts:

* running counts (a result bounded by its groups) use ``complete`` output through
  ``foreachBatch``, which rewrites the result table on each micro-batch: replaying a batch
  after a crash rewrites the same table;
* row outputs use the exactly-once Parquet file sink, or ``foreachBatch`` writing each batch to
  its own folder named by batch id, so a replayed batch replaces itself.

``trigger="available"`` processes everything present and stops (tests, backfills);
``trigger="continuous"`` keeps running with a processing-time trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripscope.functions.calendar import clock_hour, pickup_cluster
from tripscope.functions.predicates import coordinate_trip_kept, zone_trip_kept
from tripscope.functions.requests import validate_requests
from tripscope.operators import forest, model_log
from tripscope.operators.monitoring import health_status
from tripscope.rules import HEALTH


@dataclass(frozen=True)
class StreamPaths:
    source: str               # folder the input files arrive in
    output: str               # result table folder
    checkpoint: str           # progress and state of the query
    file_glob: str | None = None  # only files whose name matches, when the folder holds others
    max_files: int | None = None  # files per micro-batch; all that wait, if None


def read_stream(spark: SparkSession, paths: StreamPaths, schema: StructType) -> DataFrame:
    """Parquet files arriving in ``paths.source``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if paths.max_files:
        reader = reader.option("maxFilesPerTrigger", paths.max_files)
    if paths.file_glob:
        reader = reader.option("pathGlobFilter", paths.file_glob)
    return reader.parquet(paths.source)


def _start(writer: DataStreamWriter, checkpoint: str, trigger: str, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger == "available" else writer.trigger(processingTime=interval)
    return writer.start()


def _finish(query: StreamingQuery, trigger: str) -> StreamingQuery:
    if trigger == "available":
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def _rewrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def running_counts(spark: SparkSession, counts: DataFrame, paths: StreamPaths, trigger: str = "available",
                   interval: str = "1 minute") -> StreamingQuery:
    """Keep ``counts`` (a streaming aggregation) current in ``paths.output``."""
    writer = counts.writeStream.outputMode("complete").foreachBatch(_rewrite(paths.output))
    return _finish(_start(writer, paths.checkpoint, trigger, interval), trigger)


def hourly_demand_stream(spark: SparkSession, paths: StreamPaths, schema: StructType,
                         trigger: str = "available") -> StreamingQuery:
    """Running trip counts per pickup cluster and clock hour. No watermark: late and
    out-of-order trips are counted like any other, so the result equals the batch count."""
    trips = read_stream(spark, paths, schema)
    counts = (trips.groupBy(pickup_cluster().alias("pickup_cluster"),
                            clock_hour("tpep_pickup_datetime").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n_trips")))
    return running_counts(spark, counts, paths, trigger)


def cleaning_audit_stream(spark: SparkSession, paths: StreamPaths, schema: StructType,
                          trigger: str = "available") -> StreamingQuery:
    """Running per-month counts of coordinate trips kept and removed by cleaning."""
    trips = read_stream(spark, paths, schema)
    counts = (trips.groupBy("file_month")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(coordinate_trip_kept()).alias("n_kept"))
              .withColumn("n_removed", F.col("n_rows") - F.col("n_kept")))
    return running_counts(spark, counts, paths, trigger)


def model_health_stream(spark: SparkSession, paths: StreamPaths, schema: StructType,
                        trigger: str = "available") -> StreamingQuery:
    """Each run's current metrics and verdict; a later correction replaces an earlier value
    whatever the arrival order, because the winner is a max over (logged_at, value)."""
    log = read_stream(spark, paths, schema)
    verdicts = model_log.run_metrics(log).withColumns(health_status("r2", "rmse", HEALTH))
    return running_counts(spark, verdicts, paths, trigger)


def clean_trips_stream(spark: SparkSession, paths: StreamPaths, schema: StructType,
                       trigger: str = "available", interval: str = "1 minute") -> StreamingQuery:
    """Append kept zone trips to a Parquet table, exactly once across stops and restarts."""
    trips = read_stream(spark, paths, schema)
    writer = trips.filter(zone_trip_kept()).writeStream.outputMode("append").format("parquet") \
        .option("path", paths.output)
    return _finish(_start(writer, paths.checkpoint, trigger, interval), trigger)


def score_request_stream(spark: SparkSession, paths: StreamPaths, schema: StructType, model_path: str,
                         trigger: str = "available", interval: str = "1 minute") -> StreamingQuery:
    """Score each distinct request once with the saved model.

    Copies of a request share its request_id; the first copy seen is kept (streaming
    de-duplication keeps one state entry per request id). Each micro-batch writes its valid
    predictions and its invalid requests with their reason to folders named by batch id, so a
    batch replayed after a failure overwrites its own output and nothing is lost or repeated.
    """
    model = forest.load_model(model_path)
    requests = read_stream(spark, paths, schema).dropDuplicates(["request_id"])
    checked = validate_requests(requests)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = batch.filter(F.col("status") == "valid")
            (forest.predict_with(model, valid).select("request_id", "received_at", "predicted_demand")
             .write.mode("overwrite").parquet(f"{paths.output}/predictions/batch={batch_id}"))
            (batch.filter(F.col("status") != "valid").select("request_id", "received_at", "source", "client_ref",
                                                               "payload", "status")
             .write.mode("overwrite").parquet(f"{paths.output}/rejected/batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = checked.writeStream.outputMode("append").foreachBatch(write)
    return _finish(_start(writer, paths.checkpoint, trigger, interval), trigger)
