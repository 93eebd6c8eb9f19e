"""Helpers to compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

from emporium.schemas import RAW_TABLES


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", round(float(value), 6))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 6))
    if isinstance(value, int):
        return ("num", round(float(value), 6))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("seq", tuple(_norm(v) for v in value))
    return ("s", str(value))


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(df: DataFrame, source_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(source_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    actual = normalized(tuple(r) for r in df.collect())
    expected = normalized(expected)
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"first differing row:\n spark  {a}\n duckdb {e}"
