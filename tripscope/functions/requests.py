"""Parsing and validating demand-request payloads (JSON text)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.rules import DEMAND_FEATURES

# Whole-number inputs of a request and their allowed ranges, inclusive.
REQUEST_RANGES = {"hour": (0, 23), "day_of_week": (0, 6), "pickup_cluster": (0, 9), "is_peak_hour": (0, 1)}

# Text of a decimal number, as a JSON number or inside a JSON string.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# How the JSON reader spells a number too large for a double: a number, but not finite.
OVERFLOW_PATTERN = r'^"-?Infinity"$'


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    The JSON readers ignore text after the first value. Inside an array and inside an object, such
    text breaks the one bracket or the other, and the strict reader also refuses single quotes."""
    return (F.json_object_keys(text).isNotNull()
            & F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
            & F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull())


def extract_payload(df: DataFrame, payload: str = "payload", keys=DEMAND_FEATURES) -> DataFrame:
    """Append ``_json_ok`` (payload is a JSON object) and one raw text column ``_raw_<key>``
    per key, parsing each payload once. Keys match exactly, case included; a JSON null or an
    absent key gives NULL; numbers and strings give their text."""
    raw = F.json_tuple(F.col(payload), *keys).alias(*[f"_raw_{k}" for k in keys])
    return df.select("*", is_json_object(F.col(payload)).alias("_json_ok"), raw)


def request_status(keys=DEMAND_FEATURES) -> Column:
    """First failing check of an extracted payload: bad_json, missing_field, bad_type,
    out_of_range; otherwise valid."""
    raws = {k: F.col(f"_raw_{k}") for k in keys}
    missing = F.lit(False)
    bad_type = F.lit(False)
    out_of_range = F.lit(False)
    for k, r in raws.items():
        missing = missing | r.isNull()
        bad_type = bad_type | ~(r.rlike(DECIMAL_PATTERN) | r.rlike(OVERFLOW_PATTERN))
        v = F.regexp_replace(r, '"', "").try_cast("double")
        if k in REQUEST_RANGES:
            lo, hi = REQUEST_RANGES[k]
            ok = (v == F.floor(v)) & (v >= lo) & (v <= hi)
        else:
            ok = ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
        out_of_range = out_of_range | ~F.coalesce(ok, F.lit(False))
    return (F.when(~F.col("_json_ok"), "bad_json")
            .when(missing, "missing_field")
            .when(bad_type, "bad_type")
            .when(out_of_range, "out_of_range")
            .otherwise("valid"))


def request_features(keys=DEMAND_FEATURES) -> dict[str, Column]:
    """The six model inputs of a valid request, typed as the model was trained."""
    out = {}
    for k in keys:
        v = F.col(f"_raw_{k}").try_cast("double")
        out[k] = v.cast("int") if k in REQUEST_RANGES else v
    return out


def validate_requests(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Append ``status`` and the typed inputs (NULL unless valid); drops the raw columns."""
    extracted = extract_payload(df, payload)
    checked = extracted.withColumn("status", request_status())
    valid = F.col("status") == "valid"
    feats = {k: F.when(valid, c) for k, c in request_features().items()}
    return checked.withColumns(feats).drop("_json_ok", *[f"_raw_{k}" for k in DEMAND_FEATURES])
