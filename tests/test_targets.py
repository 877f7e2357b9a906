"""Targets that are replaced together, renewed by key or added to, and how they are compared with their sources."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.test_migrate import MAP_DDL, ROWS, _catalog, _config, _env, _source
from wareshift.operators.config import config_scan
from wareshift.operators.reconcile import record_differences
from wareshift.operators.schema import resolve_table, target_drift
from wareshift.plans.migrate import StepFailed, migrate_together
from wareshift.plans.targets import TargetCatalog, database_name


def test_wave_replaces_all_targets_or_none(spark):
    source, _ = _source(spark, ROWS)
    work, targets, log = _env(spark)
    run = lambda names, rows: migrate_together(spark, _config(spark), _catalog(spark), rows, names, f"{work}/stage", targets, log)
    done = run(["ORDERS", "orders"], source)
    assert [targets.table(r.target).count() for r in done] == [len(ROWS)] * 2
    fewer, _ = _source(spark, ROWS[:1])
    with pytest.raises(StepFailed):
        run(["ORDERS", "GHOST"], fewer)
    assert [targets.table(r.target).count() for r in done] == [len(ROWS)] * 2
    assert not [t.name for t in spark.catalog.listTables(done[0].target.database) if "__" in t.name]


def test_record_differences(spark):
    source = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "", 3), (4, "d", 4), (5, "e", 5)], "ID long, A string, B int")
    target = spark.createDataFrame(
        [(1, "a", 1), (2, "b", None), (2, "b", None), (3, None, 3), (3, "", 4), (4, "D", 4), (6, "x", 1), (None, "a", 1), (None, "b", 1)], "id long, a string, b int"
    )
    found = {r.id: (r.difference, r.target_rows, r.changed_columns) for r in record_differences(source, target, "ID").collect()}
    assert found == {
        2: ("repeated", 2, None),
        3: ("changed", 2, ["a", "b"]),
        4: ("changed", 1, ["a"]),
        5: ("missing", 0, None),
        6: ("extra", 1, None),
        None: ("extra", 2, None),
    }


def test_target_drift(spark):
    # Targets made up for the test: one as the catalog wants it, one out of step, one never loaded.
    config = config_scan(spark.createDataFrame([("orders ", "SALES", t, "D", "S") for t in ("SAME", "OTHER", "NEW")], MAP_DDL))
    columns = lambda table, *cols: [("D", "S", table, i + 1, *c) for i, c in enumerate(cols)]
    same = columns("SAME", ("order_id", "BIGINT"), ("code", "char( 3 )"), ("note", "varchar(100)"), ("placed", "date"), ("tags", "array<string>"))
    other = columns("OTHER", ("CODE", "char(3)"), ("ORDER_ID", "integer"), ("NOTE", "varchar(100)"), ("TAGS", "string"), ("LEFT_OVER", "int"))
    present = spark.createDataFrame(same + other, "target_database string, target_schema string, target_table string, column_position int, column_name string, data_type string")
    found = [tuple(r) for r in target_drift(config, _catalog(spark), present).collect()]
    assert found == [("SALES", "ORDERS", "D", "S", "OTHER", 1, 1, 1, True)]


def _frame(spark, *rows):
    return spark.createDataFrame(rows, "ORDER_ID long, CODE string")


def test_a_swap_that_a_crash_cut_short_is_finished_by_the_next_run(spark):
    class Crash(BaseException):
        """Ends the run as a lost driver would: nothing is put back."""

    spec = resolve_table(_catalog(spark).where("column_id < 1027"), "SALES", "ORDERS")
    for crash_at in range(5):
        work, targets, _ = _env(spark)
        targets = TargetCatalog(spark, targets.location, targets.prefix, journal=f"{work}/swaps")
        assert targets.recover() == 0
        names = [targets.name("D", "S", t) for t in ("ONE", "TWO")]
        for name in names:
            targets.load(name, spec, _frame(spark, (1, "old")))
        filled = [targets.prepare(name, spec) for name in names]
        for fresh in filled:
            targets.fill(fresh, _frame(spark, (1, "new"), (2, "new")))
        rename, left = targets._rename, [crash_at]

        def crashing(src, dst):
            if not left[0]:
                raise Crash
            left[0] -= 1
            rename(src, dst)

        targets._rename = crashing
        if crash_at < 4:
            with pytest.raises(Crash):
                targets.swap_in(list(zip(filled, names)))
        else:
            targets.swap_in(list(zip(filled, names)))
        again = TargetCatalog(spark, targets.location, targets.prefix, journal=f"{work}/swaps")
        assert again.recover() == (crash_at < 4) and again.recover() == 0
        assert [again.table(name).count() for name in names] == [2, 2]
        assert sorted(t.name for t in spark.catalog.listTables(names[0].database)) == ["one", "two"]


def test_targets_that_differ_in_any_part_are_different_tables():
    parts = [("A_B", "C"), ("A", "B_C"), ("A__B", "C"), ("A", "_B__C"), ("A_", "B_C"), ("A-B", "C"), ("A B", "C"), ("é", "C"), ("è", "C"), ("A", "B"), ("AB", "")]
    names = [database_name(*p) for p in parts]
    assert len(set(names)) == len(parts)
    assert all(re.fullmatch(r"[a-z0-9_]+", n) for n in names)
    assert database_name(" a ", "b") == database_name("A", "B") == "a__b"


def test_statements_for_a_configured_catalog(spark):
    class Session:
        """Stands for a session with a catalog named LAKE; keeps the statements it is given."""

        def __init__(self):
            self.said, self.conf, self.catalog = [], self, self
            self.sql = self.said.append

        def get(self, key, default=None):
            return "x" if key == "spark.sql.catalog.LAKE" else default

        def tableExists(self, name):
            return "__" not in name

    session = Session()
    targets = TargetCatalog(session)
    target = targets.name("LAKE", "sales", "ORDERS")
    spec = resolve_table(_catalog(spark).where("column_id < 1027"), "SALES", "ORDERS")
    targets.replace_empty(target, spec)
    assert session.said == ["CREATE NAMESPACE IF NOT EXISTS `LAKE`.`sales`", f"CREATE OR REPLACE TABLE `LAKE`.`sales`.`ORDERS` ({spec.ddl()})"]
    session.said.clear()
    targets.swap_in([(target.sibling("NEW"), target)])
    said = [re.sub("__old_[0-9a-f]{8}", "__old", s) for s in session.said]
    assert said == [
        "ALTER TABLE `LAKE`.`sales`.`ORDERS` RENAME TO `sales`.`ORDERS__old`",
        "ALTER TABLE `LAKE`.`sales`.`NEW` RENAME TO `sales`.`ORDERS`",
        "DROP TABLE IF EXISTS `LAKE`.`sales`.`ORDERS__old`",
    ]


def test_only_changed_partitions_are_rewritten(spark):
    _, targets, _ = _env(spark)
    spec = resolve_table(_catalog(spark).where("column_id < 1027"), "SALES", "ORDERS")
    target = targets.name("D", "S", "PARTED")
    targets.create_partitioned(target, spec, "CODE")
    refresh = lambda *rows: {r.CODE: (r.rows_before, r.rows_after, r.rewritten) for r in targets.refresh_partitions(target, _frame(spark, *rows), "CODE").collect()}
    files = lambda: {code: {r.f for r in targets.table(target).where(F.col("CODE").eqNullSafe(code)).select(F.input_file_name().alias("f")).collect()} for code in ("AAA", "BBB", "CCC", None)}
    first = [(1, "AAA"), (1, "AAA"), (2, "BBB"), (3, None), (4, "CCC")]
    assert refresh(*first) == {"AAA": (0, 2, True), "BBB": (0, 1, True), None: (0, 1, True), "CCC": (0, 1, True)}
    before = files()
    assert set(refresh(*first).values()) == {(2, 2, False), (1, 1, False)} and files() == before
    second = [(1, "AAA"), (2, "BBB"), (5, None), (3, None), (6, "DDD")]
    assert refresh(*second) == {"AAA": (2, 1, True), "BBB": (1, 1, False), None: (1, 2, True), "CCC": (1, 0, True), "DDD": (0, 1, True)}
    assert sorted(map(str, map(tuple, targets.table(target).collect()))) == sorted(map(str, second))
    assert files()["BBB"] == before["BBB"] and not files()["AAA"] & before["AAA"]
    with pytest.raises(Exception, match="broken"):
        targets.refresh_partitions(target, _frame(spark, (7, "AAA")).select(F.when(F.col("ORDER_ID") == 7, F.raise_error(F.lit("broken"))).cast("long").alias("ORDER_ID"), "CODE"), "CODE")
    assert targets.table(target).count() == len(second)
