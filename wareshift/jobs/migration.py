"""Jobs that move rows: extract, export, stage, create, load, and check the result.

By default a run works in a fresh folder under the session's work root and puts
targets in session-catalog databases prefixed with that run's id, so runs never
share files or tables. Jobs with a ``work`` parameter load the mapped targets
themselves when it is given; stage and step log are then kept in that folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.functions.names import clean_key
from wareshift.operators import export as ex
from wareshift.operators import profile as prof
from wareshift.operators import reconcile as rec
from wareshift.operators import schema as sch
from wareshift.operators.catalog import partitioning_column
from wareshift.operators.config import config_scan
from wareshift.operators.runlog import OK, STEPS, RunLog, resume_after_stop
from wareshift.plans import migrate as plan
from wareshift.plans.targets import TargetCatalog, TargetName
from wareshift.session import checkpointed, lower_names, new_work_dir, read_table
from wareshift.sources.stage import read_stage_records
from wareshift.sources.tables import FolderSource, extract_table as extract

DEFAULT_TABLE = "LEDGER_ENTRIES"
DEFAULT_SPLIT_COLUMN = "entry_id"
DEFAULT_SESSIONS = 16


@dataclass(frozen=True)
class Workspace:
    """One run's work folder, stage root, target catalog and run log."""

    root: str
    stage_root: str
    targets: TargetCatalog
    log: RunLog


def workspace(spark: SparkSession, label: str, folder: str | None = None) -> Workspace:
    """A throwaway workspace, or with ``folder`` the permanent one: the mapped targets, with stage and log in ``folder``.

    Targets that an earlier run with that folder left half swapped are put right first.
    """
    if folder:
        targets = TargetCatalog(spark, journal=f"{folder}/swaps")
        targets.recover()
        return Workspace(root=folder, stage_root=f"{folder}/stage", targets=targets, log=RunLog(spark, f"{folder}/run_log"))
    work = new_work_dir(spark, label)
    prefix = f"ws{uuid.uuid4().hex[:8]}_"
    return Workspace(
        root=work,
        stage_root=f"{work}/stage",
        targets=TargetCatalog(spark, location=f"{work}/targets", prefix=prefix),
        log=RunLog(spark, f"{work}/run_log"),
    )


def _inputs(spark: SparkSession, root: str):
    config = config_scan(read_table(spark, root, "table_map"))
    catalog = read_table(spark, root, "catalog_columns")
    return config, catalog, FolderSource(spark, root)


def _bound_source(spark: SparkSession, root: str, source_table: str) -> tuple[DataFrame, sch.TableSpec]:
    config, catalog, source = _inputs(spark, root)
    _, spec, src = plan.describe_for_export(config, catalog, source, source_table)
    return sch.apply_schema(src, spec), spec


def _run_migration(spark: SparkSession, root: str, source_table: str = DEFAULT_TABLE, work: str | None = None) -> tuple[Workspace, plan.MigrationResult]:
    config, catalog, source = _inputs(spark, root)
    ws = workspace(spark, "migrate", work)
    result = plan.migrate_table(spark, config, catalog, source, source_table, ws.stage_root, ws.targets, ws.log)
    return ws, result


def migrate_table(spark: SparkSession, root: str, source_table: str = DEFAULT_TABLE, work: str | None = None) -> DataFrame:
    """Full refresh of the table's mapped target; returns the loaded target (lower-case column names)."""
    ws, result = _run_migration(spark, root, source_table, work)
    return lower_names(ws.targets.table(result.target))


def cutover_wave(spark: SparkSession, root: str, source_tables: str = "LEDGER_ENTRIES,CARD_AUTH", work: str | None = None) -> DataFrame:
    """Refresh the permanent targets of related tables together, all or none; one row per table compares it with its source."""
    config, catalog, source = _inputs(spark, root)
    ws = workspace(spark, "cutover", work or new_work_dir(spark, "cutover"))
    results = plan.migrate_together(spark, config, catalog, source, source_tables.split(","), ws.stage_root, ws.targets, ws.log)
    return compared(spark, ws.targets, source, dict(zip(source_tables.split(","), results)))


def compared(spark: SparkSession, targets: TargetCatalog, source, results: dict[str, plan.MigrationResult]) -> DataFrame:
    """One row per migrated table: its name, its target, the rows of both and whether they hold the same rows equally often."""
    rows = []
    for name, done in results.items():
        bound = sch.apply_schema(source.read(done.mapping["source_database"], done.mapping["source_table"]), done.spec)
        loaded = targets.table(done.target)
        counts = rec.row_counts(bound, loaded, name).first()
        target_name = ".".join(done.mapping[c] for c in ("target_database", "target_schema", "target_table"))
        rows.append((name, target_name, counts["source_rows"], counts["target_rows"], rec.roundtrip_diff(bound, loaded, bound.columns[0]).isEmpty()))
    return spark.createDataFrame(rows, "source_table string, target_name string, source_rows bigint, target_rows bigint, same_rows boolean")


def rerun_stopped(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Rerun every mapped table that the step log in ``work`` shows as not fully loaded, from the step it stopped at."""
    config, catalog, source = _inputs(spark, root)
    ws = workspace(spark, "rerun", work)
    return plan.resume_stopped(spark, config, catalog, source, ws.stage_root, ws.targets, ws.log, resume_after_stop(ws.log.read(), config))


def finish_stopped_run(spark: SparkSession, config: DataFrame, catalog: DataFrame, source, ws: Workspace) -> DataFrame:
    """Finish the run that the workspace's step log shows as stopped; one row per table with the steps it still took.

    Each table goes on from its first step not done: files of a finished export
    are loaded as they are, those of a broken one are replaced. The description
    that the other steps need anew counts only where it was still to do. Source
    and target are then compared. A table that fails again ends in an error, after the
    others were done.
    """
    todo = checkpointed(resume_after_stop(ws.log.read(), config))
    found = plan.rerun_each(spark, config, catalog, source, ws.stage_root, ws.targets, ws.log, todo)
    for done in found.values():
        if isinstance(done, plan.StepFailed):
            raise done
    place = F.array_position(F.array(*[F.lit(s) for s in STEPS]), F.col("step"))
    described = todo.where(F.col("resume_step") == STEPS[0]).select(F.col("source_table").alias("_table"))
    logged = ws.log.rows_of_run()
    logged = logged.where(F.col("step") != STEPS[0]).unionByName(logged.where(F.col("step") == STEPS[0]).join(described, clean_key("source_table") == F.col("_table"), "left_semi"))
    steps = logged.groupBy("source_table").agg(F.sort_array(F.collect_set(F.struct(place.alias("place"), "step"))).alias("s"))
    steps = steps.select("source_table", F.transform("s", lambda x: x["step"]).alias("steps_run"))
    rows = compared(spark, ws.targets, source, found).join(steps, "source_table")
    return rows.select("source_table", "steps_run", "source_rows", "target_rows", "same_rows")


def migrate_databases(spark: SparkSession, config: DataFrame, catalog: DataFrame, source, ws: Workspace) -> DataFrame:
    """Full refresh of every mapped table of several databases that may share table names; one row compares each with its source."""
    results = plan.migrate_databases(spark, config, catalog, source, ws.stage_root, ws.targets, ws.log)
    found = [
        compared(spark, ws.targets, source, {table: done}).select(F.lit(database).alias("source_database"), "*")
        for (database, table), done in results.items()
    ]
    return reduce(DataFrame.unionByName, found)


def refreshed_partitions(catalog: DataFrame, rows: DataFrame, spec: sch.TableSpec, ws: Workspace, target: TargetName) -> DataFrame:
    """Bring the partitioned target up to date with ``rows`` (bound to ``spec``); one row per partition tells what was rewritten.

    The target is created if absent, partitioned as the catalog says. Column
    names are in lower case.
    """
    column = partitioning_column(catalog, spec.database, spec.table)
    ws.targets.create_partitioned(target, spec, column)
    found = ws.targets.refresh_partitions(target, rows, column)
    written = found.where("rewritten").agg(F.coalesce(F.sum("rows_after"), F.lit(0))).first()[0]
    ws.log.write(spec.database, spec.table, "load", OK, row_count=int(written))
    return lower_names(found)


def find_references(spark: SparkSession, root: str, tables: str = "region,nation,customer,supplier,part,orders,lineitem") -> DataFrame:
    """Which table each integer column refers to, so that related tables migrate together and orphans are known."""
    return prof.integer_references({name: read_table(spark, root, name) for name in tables.split(",")})


def migrate_all_mapped(spark: SparkSession, root: str, parallelism: int = 2, work: str | None = None) -> DataFrame:
    """Full refresh of every mapped source table, tables sharing a target one after another; one outcome row per table."""
    config, catalog, source = _inputs(spark, root)
    ws = workspace(spark, "migrate-all", work)
    return plan.migrate_all_mapped(
        spark, config, catalog, source, ws.stage_root, ws.targets, ws.log, parallelism=parallelism,
        indices=read_table(spark, root, "catalog_indices"),
    )


def write_run_log(spark: SparkSession, root: str, source_table: str = DEFAULT_TABLE) -> DataFrame:
    """The step log rows (one per step, with row counts for export and load) a migration of the table appended."""
    ws, _ = _run_migration(spark, root, source_table)
    return ws.log.rows_of_run().select("source_table", "step", "status", "row_count")


def reconcile_row_counts(spark: SparkSession, root: str, source_table: str = DEFAULT_TABLE) -> DataFrame:
    """After a migration, the source's row count against the loaded target's: the first check of a full refresh."""
    ws, result = _run_migration(spark, root, source_table)
    _, _, source = _inputs(spark, root)
    src = source.read(result.mapping["source_database"], result.mapping["source_table"])
    return rec.row_counts(src, ws.targets.table(result.target), result.mapping["source_table"])


def reconcile_checksums(spark: SparkSession, root: str, source_table: str = DEFAULT_TABLE) -> DataFrame:
    """After a migration, per-column non-null and distinct counts of source and target, paired by name ignoring case."""
    ws, result = _run_migration(spark, root, source_table)
    _, _, source = _inputs(spark, root)
    src = source.read(result.mapping["source_database"], result.mapping["source_table"])
    return rec.column_checksums(src, ws.targets.table(result.target))


def extract_table(
    spark: SparkSession, root: str, table: str = "ledger_entries", split_on: str = DEFAULT_SPLIT_COLUMN,
    max_sessions: int = DEFAULT_SESSIONS,
) -> DataFrame:
    """A whole source table, read in up to ``max_sessions`` parallel reads."""
    return extract(FolderSource(spark, root), "", table, split_on=split_on, max_sessions=max_sessions)


def apply_schema(spark: SparkSession, root: str, source_table: str = DEFAULT_TABLE) -> DataFrame:
    """Source rows bound by position to the catalog's column names and types."""
    rows, _ = _bound_source(spark, root, source_table)
    return rows


def dates_to_text(spark: SparkSession, root: str, table: str = "ledger_entries") -> DataFrame:
    """A source table with its date columns as yyyy-MM-dd text."""
    return sch.dates_to_text(read_table(spark, root, table))


def export_csv(spark: SparkSession, root: str, table: str = "run_log", cap: int = ex.DEFAULT_FILE_CAP) -> DataFrame:
    """Export a table as quoted CSV (null marker \\N) in files of at most ``cap`` bytes and return the records written."""
    path = new_work_dir(spark, "export-csv")
    ex.export_sized_files(read_table(spark, root, table), path, cap, ex.DEFAULT_NULL_MARKER)
    return read_stage_records(spark, path, glob="part-*").select("record")


def export_sized_files(spark: SparkSession, root: str, table: str = "ledger_entries", cap: int = ex.DEFAULT_FILE_CAP) -> DataFrame:
    """Export a table in files of at most ``cap`` bytes; one row per file written."""
    df = read_table(spark, root, table)
    path = new_work_dir(spark, "export-sized")
    export = ex.export_sized_files(df, path, cap)
    return ex.export_file_report(spark, path)


def export_row_cap(spark: SparkSession, root: str, table: str = "ledger_entries", cap: int = ex.DEFAULT_FILE_CAP) -> DataFrame:
    """Widest export record of a table and the records one capped file may hold."""
    return ex.export_row_cap(read_table(spark, root, table), table.upper(), cap)


def null_marker_collisions(spark: SparkSession, root: str, table: str = "ledger_entries", marker: str = "\\N") -> DataFrame:
    """Text values per column that equal the null marker and would come back as NULL after a load."""
    return ex.marker_collisions(read_table(spark, root, table), marker)


def export_table(spark: SparkSession, root: str, source_table: str = DEFAULT_TABLE) -> DataFrame:
    """Export-only run of a mapped table; returns its files read back with the catalog schema (lower-case names)."""
    config, catalog, source = _inputs(spark, root)
    export_root = new_work_dir(spark, "export")
    result = plan.export_table(spark, config, catalog, source, source_table, export_root)
    return lower_names(
        ex.read_export(spark, result.path, result.spec.struct(), result.plan.null_marker, exact=result.plan.has_nul)
    )


def csv_roundtrip_check(spark: SparkSession, root: str, source_table: str = DEFAULT_TABLE, key: str = "entry_id") -> DataFrame:
    """Rows whose copies differ between the source and its exported files read back (none when lossless)."""
    config, catalog, source = _inputs(spark, root)
    export_root = new_work_dir(spark, "roundtrip")
    result = plan.export_table(spark, config, catalog, source, source_table, export_root)
    back = ex.read_export(spark, result.path, result.spec.struct(), result.plan.null_marker, exact=result.plan.has_nul)
    src = source.read(result.mapping["source_database"], result.mapping["source_table"])
    return rec.roundtrip_diff(src, back, key)


def replace_table(spark: SparkSession, root: str, source_table: str = DEFAULT_TABLE) -> DataFrame:
    """Recreate the table's mapped target empty; returns the new target's columns."""
    config, catalog, source = _inputs(spark, root)
    mapping, spec, _ = plan.describe_for_export(config, catalog, source, source_table)
    ws = workspace(spark, "replace")
    target = ws.targets.name(mapping["target_database"], mapping["target_schema"], mapping["target_table"])
    ws.targets.replace_empty(target, spec)
    return ws.targets.columns(target)


def approx_column_distinct(spark: SparkSession, root: str, table: str = "ledger_entries") -> DataFrame:
    """Estimated distinct values of every column of a source table (one sketch pass), to profile it before and after migration."""
    return prof.approx_column_distinct(read_table(spark, root, table))


def approx_split_points(
    spark: SparkSession, root: str, table: str = "ledger_entries", column: str = DEFAULT_SPLIT_COLUMN,
    parts: int = DEFAULT_SESSIONS,
) -> DataFrame:
    """Quantile split points giving parallel reads about equal rows."""
    return prof.approx_split_points(read_table(spark, root, table), column, parts)


def split_bounds(
    spark: SparkSession, root: str, table: str = "ledger_entries", column: str = DEFAULT_SPLIT_COLUMN,
    parts: int = DEFAULT_SESSIONS,
) -> DataFrame:
    """Equal-width read ranges of the split column and the rows in each."""
    return prof.split_bounds(read_table(spark, root, table), column, parts)


def split_key_skew(spark: SparkSession, root: str, table: str = "ledger_entries", column: str = "account_no") -> DataFrame:
    """The most frequent values of a candidate split or distribution column, to spot skew before parallel reads."""
    return prof.split_key_skew(read_table(spark, root, table), column)


def duplicate_source_rows(spark: SparkSession, root: str, table: str = "ledger_entries", key: str = "entry_id") -> DataFrame:
    """Whole rows that occur more than once in a source table, which a target with a unique key would reject."""
    return prof.duplicate_rows(read_table(spark, root, table), key)


def declared_length_check(
    spark: SparkSession, root: str, database: str = "FINANCE", table: str = "LEDGER_ENTRIES",
    source: str = "ledger_entries",
) -> DataFrame:
    """Lengths actually used in a source table's character columns (characters, bytes, over-long rows) against their declared lengths."""
    catalog = read_table(spark, root, "catalog_columns")
    declared = sch.character_columns(catalog, database, table)
    return prof.declared_length_check(read_table(spark, root, source), declared)


# --- DuckDB statements of what the jobs above return --------------------------
# Each runs over the input tables registered as views under their own names.

# ledger_entries under the catalog's column names.
LEDGER_CATALOG_NAMES_SQL = """
SELECT entry_id AS "ENTRY_ID", account_no AS "ACCOUNT_NO", branch_code AS "BRANCH_CODE", entry_date AS "ENTRY_DATE",
       posted_at AS "POSTED_AT", amount AS "AMOUNT", fx_rate AS "FX_RATE", currency AS "CURRENCY", memo AS "MEMO",
       entry_kind AS "ENTRY_KIND", seq_in_day AS "SEQ_IN_DAY", settle_time AS "SETTLE_TIME", raw_ref AS "RAW_REF",
       valid_period AS "VALID_PERIOD", tags AS "TAGS", attrs AS "ATTRS"
FROM ledger_entries
"""

APPLY_SCHEMA_SQL = LEDGER_CATALOG_NAMES_SQL
EXPORT_TABLE_SQL = "SELECT * FROM ledger_entries"
MIGRATE_TABLE_SQL = "SELECT * FROM ledger_entries"

EXTRACT_TABLE_SQL = "SELECT * FROM ledger_entries"

DATES_TO_TEXT_SQL = """
SELECT entry_id, account_no, branch_code, strftime(entry_date, '%Y-%m-%d') AS entry_date, posted_at, amount, fx_rate,
       currency, memo, entry_kind, seq_in_day, settle_time, raw_ref, valid_period, tags, attrs
FROM ledger_entries
"""


def _quoted(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL THEN '\\N' ELSE '\"' || replace(CAST({expr} AS VARCHAR), '\"', '\"\"') || '\"' END"


EXPORT_CSV_SQL = (
    "SELECT "
    + " || ',' || ".join(
        [
            _quoted("log_id"),
            _quoted("run_id"),
            _quoted("source_database"),
            _quoted("source_table"),
            _quoted("step"),
            _quoted("status"),
            _quoted("row_count"),
            _quoted("strftime(logged_at, '%Y-%m-%d %H:%M:%S.%f')"),
            _quoted("message"),
        ]
    )
    + " AS record FROM run_log"
)

NULL_MARKER_COLLISIONS_SQL = """
SELECT 'branch_code' AS column_name, count(*) FILTER (WHERE branch_code = '\\N') AS rows FROM ledger_entries
UNION ALL SELECT 'currency', count(*) FILTER (WHERE currency = '\\N') FROM ledger_entries
UNION ALL SELECT 'memo', count(*) FILTER (WHERE memo = '\\N') FROM ledger_entries
UNION ALL SELECT 'settle_time', count(*) FILTER (WHERE settle_time = '\\N') FROM ledger_entries
UNION ALL SELECT 'attrs', count(*) FILTER (WHERE attrs = '\\N') FROM ledger_entries
"""

CSV_ROUNDTRIP_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS BIGINT) AS entry_id, CAST(NULL AS BIGINT) AS copies WHERE false
"""

WRITE_RUN_LOG_SQL = """
SELECT 'LEDGER_ENTRIES' AS source_table, s.step, 'OK' AS status,
       CASE WHEN s.step IN ('export', 'load') THEN (SELECT count(*) FROM ledger_entries) END AS row_count
FROM (VALUES ('describe'), ('export'), ('stage'), ('create'), ('load')) s(step)
"""

RECONCILE_ROW_COUNTS_SQL = """
SELECT 'LEDGER_ENTRIES' AS source_table, count(*) AS source_rows, count(*) AS target_rows, true AS matched
FROM ledger_entries
"""

RECONCILE_CHECKSUMS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS source_non_null, count({c}) AS target_non_null, "
    f"count(DISTINCT {c}) AS source_distinct, count(DISTINCT {c}) AS target_distinct, true AS matched "
    "FROM ledger_entries"
    for c in (
        "entry_id", "account_no", "branch_code", "entry_date", "posted_at", "amount", "fx_rate", "currency",
        "memo", "entry_kind", "seq_in_day", "settle_time", "raw_ref", "valid_period", "tags", "attrs",
    )
)

SPLIT_BOUNDS_SQL = """
WITH b AS (SELECT min(entry_id) AS lo, max(entry_id) AS hi FROM ledger_entries),
w AS (SELECT lo, CAST(ceil((hi - lo + 1) / 16.0) AS BIGINT) AS width FROM b),
r AS (SELECT CAST(i AS INTEGER) AS range_no, lo + i * width AS lower, lo + (i + 1) * width - 1 AS upper
      FROM w, range(16) t(i))
SELECT range_no, lower, upper,
       (SELECT count(*) FROM ledger_entries WHERE entry_id BETWEEN r.lower AND r.upper) AS rows
FROM r
"""

SPLIT_KEY_SKEW_SQL = """
SELECT account_no, count(*) AS rows, count(*) / (SELECT count(*) FROM ledger_entries) AS share
FROM ledger_entries WHERE account_no IS NOT NULL
GROUP BY account_no ORDER BY rows DESC, account_no LIMIT 10
"""

DUPLICATE_SOURCE_ROWS_SQL = """
SELECT entry_id, count(*) AS copies FROM ledger_entries
GROUP BY ALL HAVING count(*) >= 2
""".replace("GROUP BY ALL", "GROUP BY entry_id, account_no, branch_code, entry_date, posted_at, amount, fx_rate, "
            "currency, memo, entry_kind, seq_in_day, settle_time, raw_ref, valid_period, tags, attrs")

DECLARED_LENGTH_CHECK_SQL = """
WITH declared AS (
  SELECT trim(column_name) AS column_name, column_length AS declared_length
  FROM catalog_columns
  WHERE upper(rtrim(database_name)) = 'FINANCE' AND upper(rtrim(table_name)) = 'LEDGER_ENTRIES'
    AND rtrim(column_type) IN ('CF', 'CV', 'CO')
),
used AS (
  SELECT 'BRANCH_CODE' AS k, branch_code AS v FROM ledger_entries
  UNION ALL SELECT 'CURRENCY', currency FROM ledger_entries
  UNION ALL SELECT 'MEMO', memo FROM ledger_entries
)
SELECT d.column_name, d.declared_length, CAST(max(length(u.v)) AS INTEGER) AS max_chars,
       CAST(max(strlen(u.v)) AS INTEGER) AS max_bytes,
       count(*) FILTER (WHERE length(u.v) > d.declared_length) AS over_length
FROM declared d JOIN used u ON upper(d.column_name) = u.k
GROUP BY d.column_name, d.declared_length
"""

REPLACE_TABLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY column_id, column_name) AS INTEGER) AS ordinal,
       trim(column_name) AS column_name,
       CASE rtrim(column_type)
         WHEN 'I8' THEN 'bigint' WHEN 'CF' THEN 'char(' || column_length || ')' WHEN 'DA' THEN 'date'
         WHEN 'TS' THEN 'timestamp_ntz'
         WHEN 'D' THEN 'decimal(' || decimal_total_digits || ',' || decimal_fractional_digits || ')'
         WHEN 'F' THEN 'double' WHEN 'CV' THEN 'varchar(' || column_length || ')' WHEN 'I1' THEN 'tinyint'
         WHEN 'I2' THEN 'smallint' WHEN 'AT' THEN 'string' WHEN 'BV' THEN 'binary'
         WHEN 'PD' THEN 'struct<begin:date,end:date>' WHEN 'A1' THEN 'array<string>' WHEN 'JN' THEN 'string'
       END AS data_type
FROM catalog_columns
WHERE upper(rtrim(database_name)) = 'FINANCE' AND upper(rtrim(table_name)) = 'LEDGER_ENTRIES'
"""
