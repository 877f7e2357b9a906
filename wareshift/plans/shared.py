"""Loading every table whose export files lie in a shared folder.

Producers drop files of many tables into one folder, at any depth, and leave
older copies of some behind. One pass over the folder picks the newest copy of
each file and sorts the records by table; each mapped table's files are then
staged under its own prefix and loaded into its target. Tables are loaded side
by side, those with a common target one after another.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wareshift.operators.config import mapping_resolution
from wareshift.operators.runlog import FAILED, OK, RunLog
from wareshift.operators.schema import CatalogTableNotFound, TableSpec, resolve_table
from wareshift.operators.stage import counted_records
from wareshift.plans.load import load_staged_table
from wareshift.plans.migrate import stage_prefix
from wareshift.plans.stage import write_staged
from wareshift.plans.targets import TargetCatalog, TargetName
from wareshift.session import new_work_dir

OUTCOME_SCHEMA = "source_table string, target_name string, objects bigint, records bigint, loaded bigint, malformed bigint, too_long bigint"


@dataclass(frozen=True)
class _Load:
    found: Row
    mapping: Row
    spec: TableSpec
    target: TargetName


def _planned(found: Row, mapping: Row | None, catalog: DataFrame, targets: TargetCatalog) -> _Load | None:
    """Where a table found in the folder goes, or None if its mapping, a part of the target's name or its columns are missing."""
    if mapping is None or None in (mapping["source_database"], mapping["target_database"], mapping["target_schema"], mapping["target_table"]):
        return None
    try:
        spec = resolve_table(catalog, mapping["source_database"], mapping["source_table"])
    except CatalogTableNotFound:
        return None
    return _Load(found, mapping, spec, targets.name(mapping["target_database"], mapping["target_schema"], mapping["target_table"]))


def load_shared_folder(
    spark: SparkSession,
    records: DataFrame,
    config: DataFrame,
    catalog: DataFrame,
    stage_root: str,
    quarantine_root: str,
    targets: TargetCatalog,
    log: RunLog,
    parallelism: int = 4,
) -> DataFrame:
    """Stage and load all tables found in ``records`` (object_key, record_no, record, staged_at); one row per table.

    ``objects`` and ``records`` count what was taken; ``loaded``, ``malformed``
    and ``too_long`` say what became of it, and are NULL for a table that has
    nowhere to go. Bad records are added to the table's folder under
    ``quarantine_root``. If a table's load fails, its target keeps its rows, the
    others are still loaded, and the first error is raised at the end. A folder
    without exports gives no rows.
    """
    path = new_work_dir(spark, "shared")
    # A folder for each table, so that its load reads nothing else; in hex, as names may be empty or hold any sign.
    picked = counted_records(records).withColumn("folder", F.concat(F.lit("t"), F.hex("source_table")))
    picked.write.partitionBy("folder").parquet(path)
    taken = spark.read.schema(picked.schema).parquet(path)
    per_object = taken.groupBy("source_table", "object_key").agg(F.count(F.lit(1)).alias("n"))
    found = per_object.groupBy("source_table").agg(F.count(F.lit(1)).alias("objects"), F.sum("n").alias("records")).collect()
    names = spark.createDataFrame([(r["source_table"],) for r in found], "source_table string")
    mappings = {r["source_table"]: r for r in mapping_resolution(config.join(names, "source_table", "left_semi").select(config.columns)).collect()}

    def run(load: _Load) -> tuple:
        table, database = load.mapping["source_table"], load.mapping["source_database"]
        mine = taken.where(F.col("folder") == "t" + table.encode().hex().upper()).select("object_key", "record_no", "record")
        step = "stage"
        try:
            log.write(database, table, "describe", OK)
            write_staged(mine.select(F.col("object_key").alias("source_object"), "record_no", "record"), stage_prefix(stage_root, table))
            log.write(database, table, "stage", OK)
            step = "load"
            done = load_staged_table(
                spark, mine, table, load.spec, targets, load.target, quarantine_path=f"{quarantine_root}/{table}", log=log, source_database=database, pick_by_name=False
            )
        except Exception as exc:
            log.write(database, table, step, FAILED, message=f"{type(exc).__name__}: {exc}")
            raise
        name = ".".join(load.mapping[c] for c in ("target_database", "target_schema", "target_table"))
        return (table, name, load.found["objects"], load.found["records"], done.loaded, done.rejected - done.too_long, done.too_long)

    groups: dict[str, list[_Load]] = {}
    outcomes = []
    for row in sorted(found, key=lambda r: r["source_table"]):
        load = _planned(row, mappings.get(row["source_table"]), catalog, targets)
        if load is None:
            outcomes.append((row["source_table"], None, row["objects"], row["records"], None, None, None))
        else:
            groups.setdefault(load.target.sql.lower(), []).append(load)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        runs = [pool.submit(lambda loads=loads: [run(load) for load in loads]) for loads in groups.values()]
    outcomes += [outcome for done in runs for outcome in done.result()]
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
