"""Helpers that compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from fuelwatch.schemas import INPUT_TABLES


def canon(value):
    """A comparable form of one value from either engine."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value else None
    if isinstance(value, float):
        return format(Decimal(repr(value)).normalize(), "f")
    if isinstance(value, int):
        return str(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    return value


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def diff_rows(spark_rows, spark_cols, ref_rows, ref_cols, limit: int = 5):
    """Empty when both sides hold the same rows; otherwise a short description."""
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: {spark_cols} vs {ref_cols}"
    left = Counter(tuple(canon(v) for v in row) for row in spark_rows)
    right = Counter(tuple(canon(v) for v in row) for row in ref_rows)
    if left == right:
        return ""
    only_spark = list((left - right).elements())[:limit]
    only_ref = list((right - left).elements())[:limit]
    return (f"{sum((left - right).values())} rows only in Spark, e.g. {only_spark}; "
            f"{sum((right - left).values())} only in the reference, e.g. {only_ref}")
