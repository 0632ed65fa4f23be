"""Named queries over a folder of trip-domain tables.

Each function takes ``(spark, folder)``, reads the tables it needs from ``folder`` with their
declared schemas, and returns a DataFrame. Queries that write files put them below the
session's checkpoint folder (see ``tripscope.session``).
"""

from pathlib import Path

_HERE = Path(__file__).parent


def result_sql() -> dict[str, str]:
    """DuckDB SQL stating what a query returns, from the ``<query>.sql`` files beside the
    query code. The SQL reads views named after the tables; tests run it over the same
    Parquet files and compare it with the Spark result."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
