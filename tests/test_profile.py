"""Estimated profiles stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from wareshift.jobs import migration as mj


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_estimates_within_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r["column_name"]: r["approx_distinct"] for r in mj.approx_column_distinct(spark, root).collect()}
    df = spark.read.parquet(os.path.join(root, "ledger_entries.parquet"))
    exact_row = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first()
    for column in df.columns:
        exact = exact_row[column]
        if exact <= 100:
            assert got[column] == exact, column
        else:
            assert abs(got[column] - exact) <= 0.05 * exact, (column, got[column], exact)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_split_points_give_equal_shares(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    points = sorted((r["split_no"], r["split_value"]) for r in mj.approx_split_points(spark, root).collect())
    assert [p[0] for p in points] == list(range(1, 16))
    path = os.path.join(root, "ledger_entries.parquet")
    con = duckdb.connect()
    total = con.execute(f"SELECT count(*) FROM read_parquet('{path}')").fetchone()[0]
    present = {v for (v,) in con.execute(f"SELECT DISTINCT entry_id FROM read_parquet('{path}')").fetchall()}
    previous = None
    for split_no, value in points:
        at_most = con.execute(f"SELECT count(*) FROM read_parquet('{path}') WHERE entry_id <= {value}").fetchone()[0]
        assert abs(at_most / total - split_no / 16) <= 0.01
        assert value in present
        assert previous is None or value >= previous
        previous = value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_references_match_all_pairs_of_columns(spark, data_dir, folder):
    con = duckdb.connect()
    columns = {}
    for table in ("region", "nation", "customer", "supplier", "part", "orders", "lineitem"):
        data = con.execute(f"SELECT * FROM read_parquet('{os.path.join(data_dir, folder, table)}.parquet')").to_arrow_table()
        columns |= {(table, f.name.lower()): data[f.name].to_pylist() for f in data.schema if str(f.type).startswith("int")}
    keys = {k: set(v) for k, v in columns.items() if v and None not in v and len(set(v)) == len(v)}
    want = set()
    for name, values in columns.items():
        filled = [v for v in values if v is not None]
        if name in keys or not filled:
            continue
        fits = {k: sum(v not in held for v in filled) for k, held in keys.items() if k[0] != name[0]}
        fits = {k: n for k, n in fits.items() if 20 * n <= len(filled)}
        fewest = min((len(keys[k]) for k in fits), default=0)
        want |= {(*name, *k, len(filled), n, fewest, len(set(filled) & keys[k])) for k, n in fits.items() if len(keys[k]) == fewest}
    assert {tuple(r) for r in mj.find_references(spark, os.path.join(data_dir, folder)).collect()} == want
