"""Loading all tables of a shared export folder in one run."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_load import _brute_force_card_auth, brute_force_fields
from tests.test_migrate import _catalog, _config, _env
from wareshift.jobs.stage import load_shared_folder
from wareshift.plans.shared import load_shared_folder as load_folder
from wareshift.plans.stage import read_staged, write_staged
from wareshift.session import read_table


def _taken(listing):
    """Records by table and object that a load of the folder takes, each file once."""
    arrived = defaultdict(list)
    for r in listing:
        name = r["object_key"].rsplit("/", 1)[-1]
        if "_export" in name and name.lower().endswith(".csv"):
            arrived[name].append((r["staged_at"], r["object_key"]))
    newest = {max(copies)[1]: name.split("_export")[0] for name, copies in arrived.items()}
    tables = defaultdict(lambda: defaultdict(dict))
    for r in listing:
        if r["object_key"] in newest:
            tables[newest[r["object_key"]]][r["object_key"]][r["record_no"]] = r["record"]
    return tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_table_of_the_folder_is_loaded_once(spark, data_dir, folder):
    root, work = os.path.join(data_dir, folder), tempfile.mkdtemp(prefix="wareshift-shared-")
    tables = _taken(read_table(spark, root, "staged_records").collect())
    for again in range(2):
        found = {r["source_table"]: r for r in load_shared_folder(spark, root, work=work).collect()}
        assert {t: (r["objects"], r["records"]) for t, r in found.items()} == {t: (len(o), sum(map(len, o.values()))) for t, o in tables.items()}
        for r in found.values():
            assert (r["target_name"] is None) == (r["loaded"] is None)
            assert r["loaded"] is None or r["loaded"] + r["malformed"] + r["too_long"] == r["records"]
    auth = found["CARD_AUTH"]
    records = {(key, no): rec for key, some in tables["CARD_AUTH"].items() for no, rec in some.items()}
    reasons = {at: _brute_force_card_auth(brute_force_fields(rec))[0] for at, rec in records.items()}
    counts = Counter(reasons.values())
    assert (auth["loaded"], auth["malformed"], auth["too_long"]) == (counts[None], counts["malformed"], counts["too_long"])
    # Both runs filed the same rejects; the staged files hold each record once.
    kept = Counter((r["object_key"], r["record_no"], r["reason"]) for r in spark.read.parquet(f"{work}/quarantine/CARD_AUTH").collect())
    assert kept == Counter({(*at, reason): 2 for at, reason in reasons.items() if reason})
    staged = read_staged(spark, f"{work}/stage/CARD_AUTH_export")
    assert Counter((r["source_object"], r["record"]) for r in staged.collect()) == Counter((key, rec) for (key, _), rec in records.items())
    steps = Counter((r["source_table"], r["step"], r["status"]) for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/run_log").collect())
    loaded = [t for t, r in found.items() if r["target_name"]]
    assert steps == Counter({(t, step, "OK"): 2 for t in loaded for step in ("describe", "stage", "load")})


def test_tables_with_nowhere_to_go_are_counted_only(spark):
    _, targets, log = _env(spark)
    work = tempfile.mkdtemp(prefix="wareshift-shared-")
    # Made-up exports: one table without a mapping, an object without a table's name, and one that isn't an export.
    rows = [("x/GHOST_export-1.csv", 1, "1"), ("x/GHOST_export-1.csv", 2, "2"), ("x/_export.CSV", 1, "1"), ("x/readme.txt", 1, "hello")]
    records = spark.createDataFrame(rows, "object_key string, record_no long, record string").withColumn("staged_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    run = lambda some: load_folder(spark, some, _config(spark), _catalog(spark), f"{work}/stage", f"{work}/quarantine", targets, log).collect()
    assert [tuple(r) for r in run(records)] == [("", None, 1, 1, None, None, None), ("GHOST", None, 1, 2, None, None, None)]
    assert run(records.limit(0)) == []
    assert not os.path.exists(f"{work}/stage")


def test_a_large_object_keeps_its_order_over_several_files(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, "b/small.csv").otherwise("a/large.csv").alias("source_object"), F.col("id").alias("record_no"), F.concat(F.lit("r"), "id").alias("record")
    )
    prefix = os.path.join(tempfile.mkdtemp(prefix="wareshift-stage-"), uuid.uuid4().hex)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_staged(rows.repartition(7), prefix)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    texts = {}
    for folder, _, names in os.walk(prefix):
        for name in sorted(n for n in names if n.startswith("part-")):
            with open(os.path.join(folder, name)) as file:
                texts.setdefault(os.path.basename(folder), []).append(file.read())
    assert max(map(len, texts.values())) > 1
    want = {"large": [f"r{i}" for i in range(20_000) if i % 10], "small": [f"r{i}" for i in range(0, 20_000, 10)]}
    assert {k.split("%2F")[-1].removesuffix(".csv"): "".join(t).split() for k, t in texts.items()} == want
