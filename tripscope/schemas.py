"""Declared schemas of the four trip-domain tables.

Jobs read with these schemas instead of inferring them, and fail when a file's columns or
types differ. Timestamps are wall-clock times without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Zone-based trips (one row per trip as delivered in a monthly file).
YELLOW_TRIPS = _schema(
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("Airport_fee", DoubleType()),
    ("file_month", StringType()),
)

# Coordinate-based trips of the older layout; times arrive as raw text.
LEGACY_TRIPS = _schema(
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", StringType()),
    ("tpep_dropoff_datetime", StringType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("pickup_longitude", DoubleType()),
    ("pickup_latitude", DoubleType()),
    ("RateCodeID", IntegerType()),
    ("store_and_fwd_flag", StringType()),
    ("dropoff_longitude", DoubleType()),
    ("dropoff_latitude", DoubleType()),
    ("payment_type", IntegerType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("file_month", StringType()),
)

# Demand-prediction requests as received at the gateway.
DEMAND_REQUESTS = _schema(
    ("request_id", LongType()),
    ("received_at", TimestampNTZType()),
    ("source", StringType()),
    ("client_ref", StringType()),
    ("payload", StringType()),
)

# Evaluation log: one row per logged metric value of a model run.
MODEL_METRICS = _schema(
    ("run_id", LongType()),
    ("model_name", StringType()),
    ("period", StringType()),
    ("metric", StringType()),
    ("value", DoubleType()),
    ("logged_at", TimestampNTZType()),
)

TABLE_SCHEMAS = {
    "yellow_trips": YELLOW_TRIPS,
    "legacy_trips": LEGACY_TRIPS,
    "demand_requests": DEMAND_REQUESTS,
    "model_metrics": MODEL_METRICS,
}

# Amount columns of the zone layout, in table order.
YELLOW_AMOUNTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
]
