"""Full-refresh runs: results, reruns, failures that keep the old target, and the step log."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from wareshift.operators.config import MappingNotFound, config_scan
from wareshift.operators.runlog import RunLog
from wareshift.operators.schema import CatalogTableNotFound
from wareshift.plans.migrate import StepFailed, migrate_all_mapped, migrate_table
from wareshift.plans.targets import TargetCatalog
from wareshift.sources.tables import FolderSource

CATALOG_DDL = (
    "database_name string, table_name string, column_name string, column_id int, column_type string, "
    "column_length int, column_format string, decimal_total_digits int, decimal_fractional_digits int, "
    "column_udt_name string, char_type int, partitioning_column string"
)
MAP_DDL = "source_table string, source_database string, target_table string, target_database string, target_schema string"


def _catalog(spark):
    # Catalog rows made up for the test; column_id has a gap, names differ in case and padding.
    return spark.createDataFrame(
        [
            ("SALES ", "ORDERS", "ORDER_ID", 1025, "I8", 8, None, None, None, None, 0, "N"),
            ("SALES", "orders ", "CODE", 1026, "CF", 3, None, None, None, None, 1, "N"),
            ("SALES", "ORDERS", "NOTE", 1028, "CV", 100, None, None, None, None, 2, "N"),
            ("SALES", "ORDERS", "PLACED", 1029, "DA", 4, None, None, None, None, 0, "N"),
            ("SALES", "ORDERS", "TAGS", 1030, "A1", 400, None, None, None, "TAGS_T", 0, "N"),
        ],
        CATALOG_DDL,
    )


def _config(spark):
    return config_scan(
        spark.createDataFrame(
            [
                ("ORDERS", "SALES", "ORDERS", "ANALYTICS", "sales"),
                ("ORDERS", "SALES", "ORDERS_OLD", "ANALYTICS", "archive"),
                ("orders", "sales", "ORDERS_LC", "ANALYTICS", "sales"),
                ("GHOST", "SALES", "GHOST", "ANALYTICS", "sales"),
            ],
            MAP_DDL,
        )
    )


def _source(spark, rows):
    folder = tempfile.mkdtemp(prefix="wareshift-src-")
    df = spark.createDataFrame(rows, "order_id long, code string, note string, placed date, tags array<string>")
    df.write.parquet(os.path.join(folder, "orders.parquet"))
    return FolderSource(spark, folder), df


ROWS = [
    (1, "ABC", 'quote " and, comma', dt.date(2024, 1, 31), ["a", None]),
    (2, None, "", None, []),
    (2, None, "", None, []),
    (3, "XY ", "line\r\nbreak \\N", dt.date(1, 1, 1), None),
]


def _env(spark):
    work = tempfile.mkdtemp(prefix="wareshift-run-")
    targets = TargetCatalog(spark, location=f"{work}/targets", prefix=f"t{uuid.uuid4().hex[:6]}_")
    return work, targets, RunLog(spark, f"{work}/log")


def test_migration_copies_every_row_and_reruns_the_same(spark):
    source, df = _source(spark, ROWS)
    work, targets, log = _env(spark)
    for _ in range(2):
        result = migrate_table(spark, _config(spark), _catalog(spark), source, "ORDERS", f"{work}/stage", targets, log)
        back = targets.table(result.target).toDF(*df.columns)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert result.mapping["target_table"] == "ORDERS"
    assert [c.name for c in result.spec.columns] == ["ORDER_ID", "CODE", "NOTE", "PLACED", "TAGS"]
    steps = [(r["step"], r["status"], r["row_count"]) for r in log.rows_of_run().collect()]
    assert sorted(steps) == sorted(
        [("describe", "OK", None), ("export", "OK", 4), ("stage", "OK", None), ("create", "OK", None), ("load", "OK", 4)] * 2
    )


def test_missing_mapping_fails_before_anything_is_written(spark):
    source, _ = _source(spark, ROWS)
    work, targets, log = _env(spark)
    with pytest.raises(StepFailed) as err:
        migrate_table(spark, _config(spark), _catalog(spark), source, "NOPE", f"{work}/stage", targets, log)
    assert err.value.step == "describe" and isinstance(err.value.cause, MappingNotFound)
    assert [(r["step"], r["status"]) for r in log.read().collect()] == [("describe", "FAILED")]
    assert not os.path.exists(f"{work}/stage")


def test_table_missing_from_catalog_fails(spark):
    source, _ = _source(spark, ROWS)
    work, targets, log = _env(spark)
    catalog = _catalog(spark).filter("false")
    with pytest.raises(StepFailed) as err:
        migrate_table(spark, _config(spark), catalog, source, "ORDERS", f"{work}/stage", targets, log)
    assert isinstance(err.value.cause, CatalogTableNotFound)


def test_failed_load_keeps_the_old_target(spark):
    source, df = _source(spark, ROWS)
    work, targets, log = _env(spark)
    first = migrate_table(spark, _config(spark), _catalog(spark), source, "ORDERS", f"{work}/stage", targets, log)
    # A code longer than CHAR(3) is refused before anything is exported.
    bad_source, _ = _source(spark, ROWS + [(4, "TOOLONG", None, None, None)])
    with pytest.raises(StepFailed) as err:
        migrate_table(spark, _config(spark), _catalog(spark), bad_source, "ORDERS", f"{work}/stage", targets, log)
    assert err.value.step == "export"
    back = targets.table(first.target).toDF(*df.columns)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert [t.name for t in spark.catalog.listTables(first.target.database)] == ["orders"]


def test_every_mapped_table_gets_an_outcome(spark):
    source, _ = _source(spark, ROWS)
    work, targets, log = _env(spark)
    out = migrate_all_mapped(spark, _config(spark), _catalog(spark), source, f"{work}/stage", targets, log, parallelism=2)
    got = {r["source_table"]: (r["status"], r["failed_step"], r["rows_loaded"]) for r in out.collect()}
    assert got == {"ORDERS": ("OK", None, 4), "orders": ("OK", None, 4), "GHOST": ("FAILED", "describe", None)}


def test_mapped_tables_that_the_source_lacks_fail_in_one_go(spark):
    source, _ = _source(spark, ROWS)
    work, targets, log = _env(spark)
    lost = [(f"LOST#{i} %", "SALES", f"LOST_{i}", "ANALYTICS", "sales") for i in range(300)]
    config = _config(spark).union(spark.createDataFrame(lost, MAP_DDL))
    out = migrate_all_mapped(spark, config, _catalog(spark), source, f"{work}/stage", targets, log, parallelism=2).collect()
    assert {r["source_table"] for r in out if r["status"] == "OK"} == {"ORDERS", "orders"}
    failed = {(r["source_database"], r["source_table"], r["failed_step"], r["message"]) for r in out if r["status"] == "FAILED"}
    assert failed == {("SALES", t, "describe", f"SourceTableNotFound: source has no table SALES.{t}") for t in ["GHOST", *[m[0] for m in lost]]}
    logged = log.rows_of_run().where("status = 'FAILED'").select("source_database", "source_table", "step", "message").collect()
    assert len(out) == len(failed) + 2 and len(logged) == len(failed) and {tuple(r) for r in logged} == failed
    # One write for them all, and one for each step of the two tables loaded.
    assert len(os.listdir(log.path)) == 1 + 2 * 5


def test_sources_tell_which_tables_they_lack(spark):
    from wareshift.sources.tables import CatalogSource

    folder = tempfile.mkdtemp(prefix="wareshift-src-")
    for name in ("a b#%", "c"):
        spark.range(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    asked = [("D", "A b#% "), ("D", "C"), ("D", "B"), ("D", "a")]
    assert FolderSource(spark, folder).missing(asked) == {("D", "B"), ("D", "a")}
    assert FolderSource(spark, f"{folder}/none").missing(asked) == set(asked)
    db = f"src_{uuid.uuid4().hex[:6]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tempfile.mkdtemp(prefix='wareshift-srcdb-')}'")
    spark.range(3).write.saveAsTable(f"{db}.c")
    assert CatalogSource(spark).missing([(db, "C"), (db, "B"), ("nowhere", "C")]) == {(db, "B"), ("nowhere", "C")}


def test_roundtrip_diff_counts_copies_both_ways(spark):
    from wareshift.operators.reconcile import roundtrip_diff

    source = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (2, "b", [1]), (3, None, [])], "id long, s string, a array<int>"
    )
    back = spark.createDataFrame(
        [(1, "a", None), (2, "b", [1]), (2, "b", [1]), (3, "", [])], "x long, y string, z array<int>"
    )
    got = sorted(tuple(r) for r in roundtrip_diff(source, back, "id").collect())
    assert got == [("file_only", 2, 1), ("file_only", 3, 1), ("source_only", 1, 1), ("source_only", 3, 1)]
    assert roundtrip_diff(source, source, "id").count() == 0


def test_resume_reuses_a_finished_export_and_matches_a_full_run(spark):
    from wareshift.operators.runlog import resume_after_stop
    from wareshift.plans.migrate import read_manifest, resume_stopped

    source, df = _source(spark, ROWS)
    work, targets, log = _env(spark)
    config = _config(spark).filter("source_table = 'ORDERS'")
    # Simulate a run stopped after its export: keep only its describe and export log rows, drop the target.
    first = RunLog(spark, log.path, run_id=1)
    stopped = migrate_table(spark, config, _catalog(spark), source, "ORDERS", f"{work}/stage", targets, first)
    spark.sql(f"DROP TABLE {stopped.target.sql}")
    first_rows = [r for r in first.read().collect() if r["step"] in ("describe", "export")]
    stopped_log = spark.createDataFrame(first_rows, first.read().schema)
    todo = resume_after_stop(stopped_log, config)
    assert [(r["source_table"], r["resume_step"]) for r in todo.collect()] == [("ORDERS", "stage")]
    assert read_manifest(spark, f"{work}/stage", "ORDERS").rows == 4

    again = RunLog(spark, f"{work}/log2", run_id=2)
    out = resume_stopped(spark, config, _catalog(spark), source, f"{work}/stage", targets, again, todo)
    assert [(r["source_table"], r["status"], r["rows_loaded"]) for r in out.collect()] == [("ORDERS", "OK", 4)]
    assert sorted(r["step"] for r in again.read().collect()) == ["create", "describe", "load", "stage"]
    back = targets.table(stopped.target).toDF(*df.columns)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_migration_from_a_catalog_table(spark):
    from wareshift.sources.tables import CatalogSource, SourceTableNotFound

    db = f"src_{uuid.uuid4().hex[:6]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tempfile.mkdtemp(prefix='wareshift-srcdb-')}'")
    df = spark.createDataFrame(ROWS, "order_id long, code string, note string, placed date, tags array<string>")
    df.write.saveAsTable(f"{db}.orders")
    work, targets, log = _env(spark)
    config = config_scan(spark.createDataFrame([("ORDERS", db, "ORDERS", "ANALYTICS", "sales")], MAP_DDL))
    catalog = _catalog(spark).withColumn("database_name", F.lit(db))
    result = migrate_table(spark, config, catalog, CatalogSource(spark), "ORDERS", f"{work}/stage", targets, log)
    back = targets.table(result.target).toDF(*df.columns)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    with pytest.raises(SourceTableNotFound):
        CatalogSource(spark).read(db, "missing")


def test_primary_index_gives_the_split_column(spark):
    source, _ = _source(spark, ROWS)
    calls = []

    class Recording:
        stable = True

        def read(self, database, table, split_on=None, max_sessions=16):
            calls.append((table, split_on))
            return source.read(database, table, split_on, max_sessions)

    indices = spark.createDataFrame(
        [("SALES", "ORDERS ", "ORDER_ID", "P", 1, 1), ("SALES", "ORDERS", "CODE", "S", 2, 1)],
        "database_name string, table_name string, column_name string, index_type string, index_number int, column_position int",
    )
    work, targets, log = _env(spark)
    config = _config(spark).filter("source_table = 'ORDERS'")
    out = migrate_all_mapped(spark, config, _catalog(spark), Recording(), f"{work}/stage", targets, log, indices=indices)
    assert [r["status"] for r in out.collect()] == ["OK"]
    assert ("ORDERS", "ORDER_ID") in calls


def test_empty_table_migrates_to_an_empty_target(spark):
    source, df = _source(spark, [])
    work, targets, log = _env(spark)
    config = _config(spark).filter("source_table = 'ORDERS'")
    result = migrate_table(spark, config, _catalog(spark), source, "ORDERS", f"{work}/stage", targets, log)
    assert result.rows_loaded == 0 and result.plan.rows == 0
    assert targets.table(result.target).count() == 0
    assert [c.lower() for c in targets.table(result.target).columns] == df.columns


def test_failure_messages_never_carry_connection_options(spark):
    from wareshift.sources.tables import JdbcSource

    # Connection values made up for the test.
    source = JdbcSource(spark, "jdbc:madeup://db.example:1/x?password=hunter2", {"user": "etl", "password": "s3cr3t-pw"})

    class Failing:
        stable = True
        redact = source.redact

        def read(self, database, table, split_on=None, max_sessions=16):
            raise RuntimeError("cannot connect to jdbc:madeup://db.example:1/x?password=hunter2 as etl with s3cr3t-pw")

    work, targets, log = _env(spark)
    config = _config(spark).filter("source_table = 'ORDERS'")
    with pytest.raises(StepFailed):
        migrate_table(spark, config, _catalog(spark), Failing(), "ORDERS", f"{work}/stage", targets, log)
    (message,) = [r["message"] for r in log.read().collect()]
    assert "hunter2" not in message and "s3cr3t-pw" not in message and "***" in message
