"""Streaming jobs: late repeats load once, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from wareshift.operators.schema import ColumnSpec, TableSpec
from wareshift.streaming import run_progress as rp

SPEC = TableSpec(
    "PAY",
    "AUTH",
    (
        ColumnSpec(1, "ID", "I8", "BIGINT", "bigint", 8, None),
        ColumnSpec(2, "CODE", "CF", "CHAR(2)", "char(2)", 2, None),
        ColumnSpec(3, "DAY", "DA", "INTDATE", "date", 4, None),
    ),
)
T0 = dt.datetime(2025, 1, 1)


# Staged records made up for the test: good, bad, decoys and repeats.
BATCH_1 = [
    ("exports/AUTH_export-1.csv", 1, '"1","AB","2024-01-01"', T0),
    ("exports/AUTH_export-1.csv", 2, '"2","ABC","2024-01-01"', T0),
    ("exports/AUTH_export-1.csv", 3, '"3","AB","2023-02-30"', T0),
    ("exports/DISAUTH_export-1.csv", 1, '"9","ZZ","2024-01-01"', T0),
]
BATCH_2 = [
    ("exports/AUTH_export-2.CSV", 1, '"4",\\N,\\N\r', T0 + dt.timedelta(minutes=5)),
    ("exports/AUTH_export-1.csv", 1, '"1","AB","2024-01-01"', T0 + dt.timedelta(minutes=6)),
]
BATCH_3 = [
    ("exports/old/AUTH_export-1.csv", 1, '"1","AB","2024-01-01"', T0 - dt.timedelta(days=7)),
    ("exports/AUTH_export-2.CSV", 1, '"4",\\N,\\N\r', T0 + dt.timedelta(hours=2)),
    ("exports/AUTH_export-2.CSV", 2, '"5","CD","2024-12-31"', T0 + dt.timedelta(hours=2)),
]


LOG_COLUMNS = "log_id long, run_id long, source_database string, source_table string, step string, status string, row_count long, logged_at timestamp_ntz, message string"


def _log_rows():
    t = dt.datetime(2025, 3, 1, 12)
    rows = []
    for i, (run, db, tbl, step, status) in enumerate(
        [
            (1, "FIN", "A", "describe", "OK"),
            (1, "FIN", "A", "load", "OK"),
            (1, "fin ", "a", "load", "Ok"),
            (1, "FIN", "B", "export", "FAILED"),
            (1, "FIN", "B", "export", "FAILED "),
            (2, "FIN", "A", "describe", "STARTED"),
            (2, "FIN", "C", "stage", "FAILED"),
            (2, "FIN", "C", "load", "failed"),
        ]
    ):
        rows.append((i, run, db, tbl, step, status, None, t - dt.timedelta(minutes=i * 7 % 5), None))
    return rows


def test_run_progress_stream_matches_batch_after_restart(spark):
    work = tempfile.mkdtemp(prefix="wareshift-progress-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    rows = _log_rows()
    schema = rp.LOG_SCHEMA
    spark.createDataFrame(rows[:4], schema).coalesce(1).write.parquet(f"{landing}/p1")
    q = rp.start_run_progress(rp.log_stream(spark, landing + "/*"), f"{work}/out", f"{work}/ckpt")
    q.awaitTermination()
    spark.createDataFrame(rows[3:], schema).coalesce(1).write.parquet(f"{landing}/p2")  # one row written twice
    q = rp.start_run_progress(rp.log_stream(spark, landing + "/*"), f"{work}/out", f"{work}/ckpt")
    q.awaitTermination()
    got = {r["run_id"]: tuple(r)[1:] for r in rp.current_progress(spark, f"{work}/out").collect()}
    want = {r["run_id"]: tuple(r)[1:] for r in rp.run_progress(spark.createDataFrame(rows, LOG_COLUMNS)).collect()}
    assert got == want
    assert got[1][:3] == (2, 1, 1)
    assert got[2][:3] == (2, 0, 2)
