"""The history of a target: versions of rows over several loads."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.test_migrate import _catalog, _env
from wareshift.jobs.stage import load_history, load_stage_with_rejects
from wareshift.operators.schema import resolve_table
from wareshift.plans.history import TargetHistory
from wareshift.session import read_table


def test_versions_over_several_loads(spark):
    _, targets, _ = _env(spark)
    spec = resolve_table(_catalog(spark).where("column_id < 1027"), "SALES", "ORDERS")
    history = TargetHistory(targets, targets.name("D", "S", "T"), spec)
    frame = lambda *rows: spark.createDataFrame(rows, "ORDER_ID long, CODE string")
    versions = lambda: sorted((tuple(r) for r in history.versions().collect()), key=repr)

    assert history.add(frame((1, "a"), (1, "a"), (2, None), (None, None))) == 4
    assert history.add(frame((1, "A"), (2, None), (None, None))) == 3
    second = [(1, "A", 2, None), (1, "a", 1, 1), (2, None, 1, None), (None, None, 1, None)]
    assert versions() == second

    broken = frame((7, "x")).withColumn("CODE", F.raise_error(F.lit("lost source")).cast("string"))
    with pytest.raises(Exception, match="lost source"):
        history.add(broken)
    assert versions() == second
    history.add(frame((1, "A"), (2, None), (None, None)))  # the third load changes nothing
    assert versions() == second
    history.add(frame((1, "a")))  # an earlier row comes back
    assert versions() == [(1, "A", 2, 3), (1, "a", 1, 1), (1, "a", 4, None), (2, None, 1, 3), (None, None, 1, 3)]
    history.add(frame((1, "a")).limit(0))
    assert not [v for v in versions() if v[3] is None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_of_staged_records_and_current_source(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    found = Counter(tuple(r) for r in load_history(spark, root).collect())
    staged = {tuple(r) for r in load_stage_with_rejects(spark, root).collect()}
    now = {tuple(r) for r in read_table(spark, root, "card_auth").collect()}
    want = {(*r, 1, None if r in now else 1) for r in staged} | {(*r, 2, None) for r in now - staged}
    assert found == Counter(want)
