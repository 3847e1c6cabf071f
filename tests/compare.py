"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("runs", "files", "predictions", "errors", "review_flags", "review_decisions",
          "inbox_files", "raw_scores", "file_observations")


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def diff(spark_df, tables_dir: str, sql: str, digits: int = 9) -> tuple[Counter, Counter]:
    """Rows only Spark gives, and rows only DuckDB gives."""
    ours = Counter(tuple(norm(v, digits) for v in r) for r in spark_df.collect())
    theirs = Counter(tuple(norm(v, digits) for v in r) for r in duck(tables_dir, sql))
    return ours - theirs, theirs - ours
