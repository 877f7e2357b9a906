"""Comparing Spark results with DuckDB statements as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame, Row


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", int(v) if v == v.to_integral_value() else float(v))
    if isinstance(v, float):
        short = float(f"{v:.12g}")
        return ("num", int(short) if short.is_integer() else short)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df: DataFrame, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
