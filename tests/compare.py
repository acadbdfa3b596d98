"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("click_log", "export_lines", "converted_lines", "events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with the folder's tables as views, clock in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def normalize(value):
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        return round(value, 9) if math.isfinite(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def spark_rows(df) -> Counter:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return rows_of(con.execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in spark: {only_left}\nonly in reference: {only_right}"
