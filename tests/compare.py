"""Comparing a Spark result with a DuckDB result as multisets of rows, floats with tolerance."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("yellow_trips", "legacy_trips", "demand_requests", "model_metrics", "events")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, f"{v:.6g}")
    if isinstance(v, (np.floating,)):
        return _key(float(v))
    if isinstance(v, (list, np.ndarray)):
        return (1, str(list(v)))
    return (1, str(v))


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif isinstance(v, pd.Timestamp):
                v = v.to_pydatetime().replace(tzinfo=None)
            elif isinstance(v, (np.integer,)):
                v = int(v)
            elif isinstance(v, (np.floating,)):
                v = float(v)
            elif isinstance(v, (np.bool_,)):
                v = bool(v)
            elif v is not None and not isinstance(v, (str, list, np.ndarray, bool, int, float)) and pd.isna(v):
                v = None
            row.append(v)
        out.append(row)
    return sorted(out, key=lambda r: [_key(v) for v in r])


def _close(a, b, rel: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-7) -> None:
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns), list(duck_df.columns))
    assert len(spark_df) == len(duck_df), f"rows: spark {len(spark_df)} vs duckdb {len(duck_df)}"
    cols = list(spark_df.columns)
    a, b = _rows(spark_df, cols), _rows(duck_df, cols)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(cols, ra, rb):
            assert _close(x, y, rel), f"row {i} column {c}: spark {x!r} vs duckdb {y!r}\n{ra}\n{rb}"
