"""Export: lossless round trips, the null marker, the file cap and the record text."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from wareshift.operators import export as ex
from wareshift.sources.stage import read_stage_records

ODD_TEXT = [
    None,
    "",
    " leading",
    "trailing ",
    'say "hi"',
    "a,b",
    "line\nbreak",
    "crlf\r\nend",
    "lone\rcr",
    "ends with backslash\\",
    "\\N",
    "tab\there",
    "emoji 😀 and ünïcødé",
    "中文 текст",
    '"\x00',
    'x"\x00"y',
    '""',
    ",",
    '"',
]

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("txt", T.StringType()),
        T.StructField("bin", T.BinaryType()),
        T.StructField("d", T.DateType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(38, 18)),
        T.StructField("f", T.DoubleType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField(
            "period", T.StructType([T.StructField("begin", T.DateType()), T.StructField("end", T.DateType())])
        ),
        T.StructField("small", T.ByteType()),
    ]
)


def _rows():
    rows = []
    for i, text in enumerate(ODD_TEXT):
        rows.append(
            (
                i,
                text,
                bytes([0, 255, 65]) if i % 3 == 0 else (b"" if i % 3 == 1 else None),
                dt.date(1, 1, 1) if i % 2 else dt.date(2024, 12, 31),
                dt.datetime(2020, 1, 2, 3, 4, 5, 123456 + i),
                decimal.Decimal("-12345678901234567890.123456789012345678") if i % 2 else None,
                [0.1, -0.0, 1e-300, float("inf"), 123456789.123456789][i % 5],
                [None, "a,b", 'q"uote', ""] if i % 2 else ([] if i % 3 else None),
                (dt.date(2020, 1, 1), None) if i % 2 else None,
                -128 if i % 2 else 127,
            )
        )
    return rows


def _scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="wareshift-test-"), name)


def test_odd_rows_round_trip_exactly(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    path = _scratch("export")
    plan = ex.export_sized_files(df, path)
    assert plan.null_marker != "\\N"  # a text value equals \N, so a free marker is chosen
    assert plan.has_nul
    back = ex.read_export(spark, path, SCHEMA, plan.null_marker, exact=plan.has_nul)
    assert back.exceptAll(df).count() == 0
    assert df.exceptAll(back).count() == 0
    assert back.count() == len(ODD_TEXT)


def test_given_marker_that_collides_fails(spark):
    df = spark.createDataFrame([(1, "\\N")], "id long, txt string")
    with pytest.raises(ex.NullMarkerCollision):
        ex.export_sized_files(df, _scratch("collide"), null_marker="\\N")


def test_export_csv_fails_on_marker_text(spark):
    df = spark.createDataFrame([(1, "\\N")], "id long, txt string")
    with pytest.raises(Exception, match="null marker"):
        ex.export_csv(df, _scratch("csv"))


def test_records_text(spark):
    df = spark.createDataFrame(
        [(1, 'a "q"', None, dt.datetime(2021, 5, 6, 7, 8, 9, 10)), (-2, "", "x", None)],
        "id long, s string, t string, ts timestamp_ntz",
    )
    path = _scratch("records")
    ex.export_csv(df, path)
    got = sorted(r["record"] for r in read_stage_records(spark, path, glob="part-*").collect())
    assert got == sorted(['"1","a ""q""",\\N,"2021-05-06 07:08:09.000010"', '"-2","",' + '"x",\\N'])


def test_file_cap_holds(spark):
    rows = [(i, "x" * (i % 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, txt string").repartition(3)
    cap = 4096
    path = _scratch("capped")
    plan = ex.export_sized_files(df, path, cap=cap)
    report = ex.export_file_report(spark, path).collect()
    assert sum(r["records"] for r in report) == 2000
    for r in report:
        assert r["size_bytes"] <= cap or r["records"] == 1
    assert plan.records_per_file == cap // plan.max_record_bytes


def test_one_record_wider_than_cap_gets_its_own_file(spark):
    df = spark.createDataFrame([(1, "y" * 5000), (2, "z")], "id long, txt string").coalesce(1)
    path = _scratch("wide")
    plan = ex.export_sized_files(df, path, cap=1000)
    assert plan.records_per_file == 1
    report = ex.export_file_report(spark, path).collect()
    assert sorted(r["records"] for r in report) == [1, 1]


def test_marker_collisions_counts_exact_matches(spark):
    df = spark.createDataFrame([("\\N", " \\N"), ("\\n", "\\N"), (None, "\\N")], "a string, b string")
    got = {r["column_name"]: r["rows"] for r in ex.marker_collisions(df, "\\N").collect()}
    assert got == {"a": 1, "b": 2}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=30))
def test_any_text_round_trips(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, txt string")
    path = _scratch("hyp")
    plan = ex.export_sized_files(df, path)
    back = ex.read_export(spark, path, df.schema, plan.null_marker, exact=plan.has_nul)
    assert sorted(back.collect()) == sorted(df.collect())
    fast = ex.read_export(spark, path, df.schema, plan.null_marker, exact=False)
    if not plan.has_nul:
        assert sorted(fast.collect()) == sorted(df.collect())


def test_mixed_widths_fill_files_up_to_the_cap(spark):
    # Widths spread over two orders of magnitude, plus one row wider than the cap.
    rows = [(i, "w" * (10 + (i * 37) % 1500)) for i in range(6000)] + [(6000, "x" * 9000)]
    df = spark.createDataFrame(rows, "id long, txt string").repartition(3)
    cap = 8192
    path = _scratch("mixed")
    plan = ex.export_sized_files(df, path, cap=cap)
    report = ex.export_file_report(spark, path).collect()
    assert sum(r["records"] for r in report) == len(rows) == plan.rows
    assert all(r["size_bytes"] <= cap or r["records"] == 1 for r in report)
    total = sum(r["size_bytes"] for r in report)
    # Files are at least about half full: far fewer than a widest-row count would give.
    assert len(report) <= 2 * total // cap + 3 * 2 * 8
    assert len(report) < len(rows) // plan.records_per_file
    back = ex.read_export(spark, path, df.schema, plan.null_marker, exact=plan.has_nul)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_interval_zoned_and_small_types_round_trip(spark):
    df = spark.sql(
        """
        SELECT * FROM VALUES
          (1, INTERVAL '3-7' YEAR TO MONTH, INTERVAL '4 05:06:07.123456' DAY TO SECOND, TIMESTAMP '2024-03-10 02:30:00.5',
           true, CAST(1.5 AS FLOAT), CAST(-32768 AS SMALLINT), map('k', 1)),
          (2, NULL, INTERVAL '-1 00:00:00' DAY TO SECOND, NULL, false, CAST('NaN' AS FLOAT), NULL, NULL)
        AS t(id, ym, ds, ts, flag, f, s, m)
        """
    )
    path = _scratch("intervals")
    plan = ex.export_sized_files(df, path)
    back = ex.read_export(spark, path, df.schema, plan.null_marker, exact=plan.has_nul)
    cols = [c for c in df.columns if c != "m"]
    assert back.select(cols).exceptAll(df.select(cols)).count() == 0
    assert df.select(cols).exceptAll(back.select(cols)).count() == 0
    assert sorted(str(r["m"]) for r in back.select("m").collect()) == sorted(str(r["m"]) for r in df.select("m").collect())


def test_rows_are_dealt_to_the_given_partitions(spark):
    path = _scratch("partitions")
    ex.export_sized_files(spark.range(100).coalesce(1), path, partitions=4)
    assert ex.export_file_report(spark, path).count() == 4


@pytest.mark.parametrize("table", ["nation", "customer", "orders", "events", "documents", "pages", "embeddings", "conversations", "lineitem"])
def test_shared_tables_round_trip(spark, data_dir, table):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{table}.parquet"))
    path = _scratch(table)
    plan = ex.export_sized_files(df, path)
    for exact in sorted({plan.has_nul, True}):
        back = ex.read_export(spark, path, df.schema, plan.null_marker, exact=exact)
        assert back.exceptAll(df).count() == 0, (table, exact)
        assert df.exceptAll(back).count() == 0, (table, exact)


def test_rerun_replaces_the_prefix_even_in_dynamic_overwrite_mode(spark):
    path = _scratch("rerun")
    wide = spark.createDataFrame([(i, "y" * (i % 3000)) for i in range(300)], "id long, txt string")
    narrow = spark.createDataFrame([(1, "a")], "id long, txt string")
    ex.export_sized_files(wide, path, cap=4096)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        plan = ex.export_sized_files(narrow, path, cap=4096)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    back = ex.read_export(spark, path, narrow.schema, plan.null_marker, exact=plan.has_nul)
    assert back.collect() == narrow.collect()


def test_width_class_bounds_every_width_tightly(spark):
    from pyspark.sql import functions as F

    widths = [1, 127, 128, 129, 255, 256, 257, 4095, 4096, 4097, (1 << 20) - 1, 1 << 20, (1 << 20) + 1, (1 << 30) + 5]
    df = spark.createDataFrame([(w,) for w in widths], "w long")
    got = df.select("w", ex._class_bound(ex._width_class(F.col("w"))).alias("bound")).collect()
    for r in got:
        assert r["bound"] >= r["w"]
        assert r["bound"] == 1 << ex.MIN_CLASS or r["bound"] // 2 < r["w"]


def test_exported_csv_is_read_back_from_capped_files(spark, tmp_path):
    from wareshift.jobs import migration

    spark.range(2000).selectExpr("id", "if(id % 7 = 0, null, concat('row ', id)) as name").coalesce(1).write.parquet(str(tmp_path / "notes.parquet"))
    found = migration.export_csv(spark, str(tmp_path), "notes", cap=4096)
    files = [f.removeprefix("file://") for f in found.inputFiles()]
    assert len(files) > 1 and all(os.path.getsize(f) <= 4096 for f in files)
    want = [f'"{i}",' + ("\\N" if i % 7 == 0 else f'"row {i}"') for i in range(2000)]
    assert sorted(r.record for r in found.collect()) == sorted(want)
