"""Jobs over the shared export folder: inventory, staging and loading staged records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wareshift.jobs.migration import workspace
from wareshift.operators import load as ld
from wareshift.operators import stage as stg
from wareshift.operators.config import config_scan, resolve_mapping
from wareshift.operators.reconcile import record_differences
from wareshift.operators.runlog import OK
from wareshift.operators.schema import apply_schema, resolve_table
from wareshift.plans import shared
from wareshift.plans.history import TargetHistory
from wareshift.plans.load import load_staged_table
from wareshift.session import lower_names, new_work_dir, read_table
from wareshift.sources.stage import distinct_records, table_objects
from wareshift.sources.tables import FolderSource

DEFAULT_STAGED_TABLE = "CARD_AUTH"
DEFAULT_STAGED_DATABASE = "PAYMENTS"
DEFAULT_DIMENSION = "BRANCH_DIM"
DEFAULT_SOURCE_FOLDER = "exports/"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_records")


def stage_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Each object of the shared export folder with its table, distinct record count and arrival time."""
    return stg.stage_inventory(_records(spark, root))


def stage_old_copies(spark: SparkSession, root: str) -> DataFrame:
    """Export files found under several folders (which a recursive load would read twice), and whether the copies agree."""
    return stg.stage_old_copies(_records(spark, root))


def stage_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """(object, position) pairs the stage listing shows more than once, with the number of listings."""
    return stg.stage_duplicate_records(_records(spark, root))


def stage_files(
    spark: SparkSession, root: str, table: str = DEFAULT_STAGED_TABLE, source_folder: str = DEFAULT_SOURCE_FOLDER, work: str | None = None
) -> DataFrame:
    """Place one table's export objects under ``<table>_export/`` in the stage, in place of what was there; returns the staged records."""
    staged = stg.stage_files(_records(spark, root), table, source_folder, f"{table}_export/")
    path = f"{work or new_work_dir(spark, 'stage')}/{table}_export"
    staged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _parsed(spark: SparkSession, root: str, table: str, database: str) -> tuple[DataFrame, object]:
    spec = resolve_table(read_table(spark, root, "catalog_columns"), database, table)
    records = distinct_records(table_objects(_records(spark, root), table))
    return ld.parse_records(records, spec), spec


def load_rejects(
    spark: SparkSession, root: str, table: str = DEFAULT_STAGED_TABLE, database: str = DEFAULT_STAGED_DATABASE
) -> DataFrame:
    """Staged records of a table that cannot be loaded, with the reason."""
    parsed, _ = _parsed(spark, root, table, database)
    return ld.rejects(parsed)


def reject_summary(
    spark: SparkSession, root: str, table: str = DEFAULT_STAGED_TABLE, database: str = DEFAULT_STAGED_DATABASE
) -> DataFrame:
    """Rejected records per object and reason."""
    return stg.reject_summary(load_rejects(spark, root, table, database))


def _mapped_spec(spark: SparkSession, root: str, table: str):
    config = config_scan(read_table(spark, root, "table_map"))
    mapping = resolve_mapping(config, table)
    spec = resolve_table(read_table(spark, root, "catalog_columns"), mapping["source_database"], mapping["source_table"])
    return mapping, spec


def _load_with_rejects(spark: SparkSession, root: str, table: str, work: str | None):
    """Workspace, target and column spec after ``table``'s staged objects were loaded."""
    mapping, spec = _mapped_spec(spark, root, table)
    ws = workspace(spark, "load-rejects", work)
    target = ws.targets.name(mapping["target_database"], mapping["target_schema"], mapping["target_table"])
    load_staged_table(
        spark,
        _records(spark, root),
        mapping["source_table"],
        spec,
        ws.targets,
        target,
        quarantine_path=f"{ws.root}/quarantine/{mapping['source_table']}",
        log=ws.log,
        source_database=mapping["source_database"],
    )
    return ws, target, spec


def load_stage_with_rejects(spark: SparkSession, root: str, table: str = DEFAULT_STAGED_TABLE, work: str | None = None) -> DataFrame:
    """Load a table's staged objects into its target, quarantining bad records; returns the target (lower-case names)."""
    ws, target, _ = _load_with_rejects(spark, root, table, work)
    return lower_names(ws.targets.table(target))


def _current_rows(spark: SparkSession, root: str, spec) -> DataFrame:
    return apply_schema(FolderSource(spark, root).read(spec.database, spec.table), spec)


def delta_load(spark: SparkSession, root: str, table: str = DEFAULT_STAGED_TABLE, key: str = "AUTH_ID", work: str | None = None) -> DataFrame:
    """Bring the target that the staged objects filled up to date with its source, keeping rows the source has purged."""
    ws, target, spec = _load_with_rejects(spark, root, table, work)
    renewed = ws.targets.renew(target, spec, _current_rows(spark, root, spec), key)
    ws.log.write(spec.database, spec.table, "load", OK, row_count=renewed)
    return lower_names(ws.targets.table(target))


def load_shared_folder(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load every table that has export files in the shared folder into its target, each file once; one row per table."""
    ws = workspace(spark, "shared-folder", work)
    config, catalog = config_scan(read_table(spark, root, "table_map")), read_table(spark, root, "catalog_columns")
    return shared.load_shared_folder(spark, _records(spark, root), config, catalog, ws.stage_root, f"{ws.root}/quarantine", ws.targets, ws.log)


def load_history(spark: SparkSession, root: str, table: str = DEFAULT_STAGED_TABLE, work: str | None = None) -> DataFrame:
    """Load a table's staged objects and then its source as it stands now, keeping every version of each row in the target's history.

    Bad records are left out (``load_rejects`` lists them).
    """
    mapping, spec = _mapped_spec(spark, root, table)
    ws = workspace(spark, "history", work)
    target = ws.targets.name(mapping["target_database"], mapping["target_schema"], mapping["target_table"])
    history = TargetHistory(ws.targets, target, spec)
    records = distinct_records(table_objects(_records(spark, root), table))
    for rows in (ld.good_rows(ld.parse_records(records, spec), spec), _current_rows(spark, root, spec)):
        ws.log.write(spec.database, spec.table, "load", OK, row_count=history.add(rows))
    return lower_names(history.versions())


def source_target_diff(spark: SparkSession, root: str, table: str = DEFAULT_STAGED_TABLE, key: str = "AUTH_ID") -> DataFrame:
    """Every record that differs between a source and the target its staged objects filled, and how."""
    ws, target, spec = _load_with_rejects(spark, root, table, None)
    return record_differences(_current_rows(spark, root, spec), ws.targets.table(target), key)


def load_csv(spark: SparkSession, root: str, table: str = DEFAULT_DIMENSION, work: str | None = None) -> DataFrame:
    """All-or-nothing insert of a table's staged objects into its target, created if absent; returns the target."""
    mapping, spec = _mapped_spec(spark, root, table)
    ws = workspace(spark, "load", work)
    target = ws.targets.name(mapping["target_database"], mapping["target_schema"], mapping["target_table"])
    if not ws.targets.exists(target):
        ws.targets.replace_empty(target, spec)
    load_staged_table(
        spark,
        _records(spark, root),
        mapping["source_table"],
        spec,
        ws.targets,
        target,
        log=ws.log,
        source_database=mapping["source_database"],
        keep_rows=True,
    )
    return ws.targets.table(target)


# --- DuckDB statements of what the jobs above return --------------------------

STAGE_INVENTORY_SQL = """
SELECT object_key,
       CASE WHEN position('_export' IN regexp_extract(object_key, '[^/]*$')) > 0
            THEN split_part(regexp_extract(object_key, '[^/]*$'), '_export', 1) END AS table_name,
       count(DISTINCT record_no) AS records, min(staged_at) AS staged_at
FROM staged_records GROUP BY object_key
"""

STAGE_DUPLICATE_RECORDS_SQL = """
SELECT object_key, record_no, count(*) AS listings FROM staged_records GROUP BY 1, 2 HAVING count(*) >= 2
"""

STAGE_OLD_COPIES_SQL = """
WITH pairs AS (
  SELECT DISTINCT regexp_extract(object_key, '[^/]*$') AS file_name, object_key, record_no, record FROM staged_records
),
sets AS (
  SELECT file_name, object_key, list(DISTINCT (record_no, record) ORDER BY (record_no, record)) AS content
  FROM pairs GROUP BY 1, 2
)
SELECT file_name, count(*) AS keys, count(DISTINCT content) = 1 AS identical
FROM sets GROUP BY file_name HAVING count(*) >= 2
"""

STAGE_FILES_SQL = """
SELECT DISTINCT 'CARD_AUTH_export/' || substr(object_key, length('exports/') + 1) AS stage_key, record_no, record
FROM staged_records
WHERE starts_with(regexp_extract(object_key, '[^/]*$'), 'CARD_AUTH_export')
  AND lower(regexp_extract(object_key, '[^/]*$')) LIKE '%.csv'
  AND starts_with(object_key, 'exports/')
"""


def stage_reload_plan(spark: SparkSession, root: str) -> DataFrame:
    """For every staged object, whether a load should read it or skip it as an older copy."""
    return stg.stage_reload_plan(_records(spark, root))


STAGE_RELOAD_PLAN_SQL = """
WITH objects AS (
  SELECT regexp_extract(object_key, '[^/]*$') AS file_name, object_key, min(staged_at) AS staged_at
  FROM staged_records GROUP BY object_key
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY file_name) AS copies,
         row_number() OVER (PARTITION BY file_name ORDER BY staged_at DESC, object_key DESC) AS rn
  FROM objects
)
SELECT CASE WHEN position('_export' IN file_name) > 0 THEN split_part(file_name, '_export', 1) END AS table_name,
       file_name, object_key, staged_at, copies, CASE WHEN rn = 1 THEN 'load' ELSE 'skip' END AS action
FROM ranked
"""
