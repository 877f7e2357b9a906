"""Full-refresh migration of mapped tables: describe, export, stage, create, load.

``migrate_table`` is the whole run for one source table:

1. *describe*: resolve the table's mapping (first match) and its catalog
   columns, and give every column a Spark type;
2. *export*: bind the source rows to those columns by position and write
   them as size-capped quoted CSV straight into the table's stage prefix
   ``<stage_root>/<SOURCE_TABLE>_export/``;
3. *stage*: check what the prefix now holds;
4. *create*: create the new target table, empty, next to the old one;
5. *load*: read the stage back by position into the new table and swap it
   in for the target.

Each step's outcome goes to the run log as the step ends; the
first failing step logs ``FAILED`` and stops the run before the target is
touched. Failure messages are redacted by the source (connection options
never reach the log). Only the mapping row and the table's column list reach
the driver; rows move in Spark jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wareshift.operators.catalog import primary_index_columns
from wareshift.operators.config import mapping_resolution, resolve_mapping
from wareshift.operators.export import DEFAULT_FILE_CAP, ExportPlan, export_sized_files, read_export
from wareshift.operators.runlog import FAILED, OK, STEPS, RunLog
from wareshift.operators.schema import TableSpec, apply_schema, resolve_table
from wareshift.plans.targets import TargetCatalog, TargetName
from wareshift.session import new_work_dir
from wareshift.sources.tables import SourceTableNotFound


class StepFailed(RuntimeError):
    """A migration step failed; ``step`` names it."""

    def __init__(self, step: str, cause: BaseException, source_database: str | None = None, message: str | None = None):
        self.message = message if message is not None else f"{type(cause).__name__}: {cause}"
        super().__init__(f"{step} failed: {self.message}")
        self.step = step
        self.cause = cause
        self.source_database = source_database


@dataclass(frozen=True)
class ExportResult:
    mapping: Row
    spec: TableSpec
    path: str
    plan: ExportPlan


@dataclass(frozen=True)
class MigrationResult:
    mapping: Row
    spec: TableSpec
    target: TargetName
    stage_path: str
    plan: ExportPlan
    rows_loaded: int
    files: int


def stage_prefix(stage_root: str, source_table: str) -> str:
    """The folder a table's export files are staged under."""
    return f"{stage_root.rstrip('/')}/{source_table}_export"


MANIFEST_FOLDER = "_manifests"
MANIFEST_SCHEMA = (
    "rows bigint, null_marker string, max_record_bytes bigint, records_per_file bigint, cap bigint, "
    "ordinary_record_bytes bigint, ordinary_records_per_file bigint, has_nul boolean"
)


def manifest_path(stage_root: str, source_table: str) -> str:
    """Where the plan of a table's finished export is kept (outside the table's prefix)."""
    return f"{stage_root.rstrip('/')}/{MANIFEST_FOLDER}/{source_table}_export"


def write_manifest(spark: SparkSession, stage_root: str, source_table: str, plan: ExportPlan) -> None:
    """Record a finished export's plan, so a later run can load the stage without exporting again."""
    row = (
        plan.rows,
        plan.null_marker,
        plan.max_record_bytes,
        plan.records_per_file,
        plan.cap,
        plan.ordinary_record_bytes,
        plan.ordinary_records_per_file,
        plan.has_nul,
    )
    spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").json(
        manifest_path(stage_root, source_table)
    )


def clear_manifest(spark: SparkSession, stage_root: str, source_table: str) -> None:
    """Forget the table's last finished export, whose files a new one is about to replace."""
    spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("overwrite").json(manifest_path(stage_root, source_table))


def read_manifest(spark: SparkSession, stage_root: str, source_table: str) -> ExportPlan | None:
    """The plan of the table's last finished export, or None when there is none."""
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).json(manifest_path(stage_root, source_table)).take(1)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return ExportPlan(**rows[0].asDict()) if rows else None


def _land_if_unstable(spark: SparkSession, df: DataFrame, source) -> DataFrame:
    """Write an unstable source once to the work folder, so sizing and export scan the same rows."""
    if getattr(source, "stable", True):
        return df
    path = new_work_dir(spark, "landing")
    df.write.parquet(path)
    return spark.read.parquet(path)


def describe_for_export(config: DataFrame, catalog: DataFrame, source, source_table: str,
                        overrides: dict[str, str] | None = None, mapping: Row | None = None,
                        split_on: str | None = None) -> tuple[Row, TableSpec, DataFrame]:
    """The mapping, the column spec and the source rows bound to it, for one source table.

    ``split_on`` names the column a source that reads in parallel ranges
    (JDBC) splits on; file sources split by file instead.
    """
    if mapping is None:
        mapping = resolve_mapping(config, source_table)
    src = source.read(mapping["source_database"], mapping["source_table"], split_on=split_on)
    spec = resolve_table(
        catalog,
        mapping["source_database"],
        mapping["source_table"],
        overrides,
        source_types=[f.dataType for f in src.schema.fields],
    )
    return mapping, spec, src


def export_table(
    spark: SparkSession,
    config: DataFrame,
    catalog: DataFrame,
    source,
    source_table: str,
    export_root: str,
    overrides: dict[str, str] | None = None,
    null_marker: str | None = None,
    cap: int = DEFAULT_FILE_CAP,
    partitions: int | None = None,
) -> ExportResult:
    """Export-only run: mapping and columns resolved, rows written under ``<SOURCE_TABLE>_export/``."""
    mapping, spec, src = describe_for_export(config, catalog, source, source_table, overrides)
    rows = apply_schema(_land_if_unstable(spark, src, source), spec)
    path = stage_prefix(export_root, mapping["source_table"])
    plan = export_sized_files(rows, path, cap, null_marker, partitions=partitions)
    return ExportResult(mapping, spec, path, plan)


def _stage_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and total bytes of the files under a stage prefix (file contents are not read)."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .option("recursiveFileLookup", "true")
        .load(path)
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
        .first()
    )
    return int(listing["files"]), int(listing["bytes"] or 0)


class _Steps:
    """Logs the steps of one table's run as they end, from ``first`` on: a rerun only repeats the description before that."""

    def __init__(self, log: RunLog, source, source_table: str, first: str = STEPS[0]):
        self.log, self.database, self.table, self.first = log, "", source_table, first
        self.redact = getattr(source, "redact", lambda text: text)

    def ok(self, step: str, row_count: int | None = None) -> None:
        if step == STEPS[0] or STEPS.index(step) >= STEPS.index(self.first):
            self.log.write(self.database, self.table, step, OK, row_count)

    def failed(self, step: str, exc: BaseException) -> StepFailed:
        message = self.redact(f"{type(exc).__name__}: {exc}")
        self.log.write(self.database, self.table, step, FAILED, message=message)
        return StepFailed(step, exc, self.database or None, message)


@dataclass(frozen=True)
class _Filled:
    """A table filled with all exported rows, ready to take its target's place."""

    fresh: TargetName
    result: MigrationResult
    steps: _Steps


def _fill_new_table(
    spark: SparkSession,
    config: DataFrame,
    catalog: DataFrame,
    source,
    source_table: str,
    stage_root: str,
    targets: TargetCatalog,
    log: RunLog,
    overrides: dict[str, str] | None = None,
    null_marker: str | None = None,
    cap: int = DEFAULT_FILE_CAP,
    resume_from: str = STEPS[0],
    source_database: str | None = None,
    split_on: str | None = None,
    partitions: int | None = None,
    mapping: Row | None = None,
) -> _Filled:
    """All steps of a full refresh but the last: the target isn't touched yet."""
    steps = _Steps(log, source, source_table, resume_from)
    if source_database is not None:
        config = config.where(F.col("source_database") == source_database)
        stage_root = f"{stage_root}/{source_database.strip()}"
    try:
        first = mapping if mapping is not None else resolve_mapping(config, source_table)
        steps.database, steps.table = first["source_database"], first["source_table"]
        mapping, spec, src = describe_for_export(
            config, catalog, source, source_table, overrides, mapping=first, split_on=split_on
        )
        target = targets.name(mapping["target_database"], mapping["target_schema"], mapping["target_table"])
    except Exception as exc:
        raise steps.failed("describe", exc) from exc
    steps.ok("describe")

    table = steps.table
    path = stage_prefix(stage_root, table)
    try:
        plan = read_manifest(spark, stage_root, table) if resume_from in ("stage", "create", "load") else None
        reused = plan is not None
        if not reused:
            steps.first = min(steps.first, "export", key=STEPS.index)
            # Without a manifest nobody loads the files of an export that didn't finish.
            clear_manifest(spark, stage_root, table)
            bound = apply_schema(_land_if_unstable(spark, src, source), spec)
            plan = export_sized_files(bound, path, cap, null_marker, partitions=partitions)
            write_manifest(spark, stage_root, table, plan)
    except Exception as exc:
        raise steps.failed("export", exc) from exc
    if not reused:
        steps.ok("export", plan.rows)

    try:
        files, _ = _stage_files(spark, path)
        if plan.rows and not files:
            raise RuntimeError(f"no export files under the stage prefix for {steps.database}.{table}")
    except Exception as exc:
        raise steps.failed("stage", exc) from exc
    steps.ok("stage")

    try:
        fresh = targets.prepare(target, spec)
    except Exception as exc:
        raise steps.failed("create", exc) from exc
    steps.ok("create")

    try:
        staged = read_export(spark, path, spec.struct(), plan.null_marker, exact=plan.has_nul)
        loaded = targets.fill(fresh, staged, expected=plan.rows)
    except Exception as exc:
        targets.abandon(fresh)
        raise steps.failed("load", exc) from exc
    return _Filled(fresh, MigrationResult(mapping, spec, target, path, plan, loaded, files), steps)


def _replace_targets(targets: TargetCatalog, filled: list[_Filled]) -> None:
    """Swap all filled tables in, or none, and log their loads."""
    try:
        targets.swap_in([(f.fresh, f.result.target) for f in filled])
    except Exception as exc:
        for f in filled:
            targets.abandon(f.fresh)
        raise [f.steps.failed("load", exc) for f in filled][0] from exc
    for f in filled:
        f.steps.ok("load", f.result.rows_loaded)


def migrate_table(
    spark: SparkSession,
    config: DataFrame,
    catalog: DataFrame,
    source,
    source_table: str,
    stage_root: str,
    targets: TargetCatalog,
    log: RunLog,
    **options,
) -> MigrationResult:
    """Full refresh of the target mapped to ``source_table``; see the module docstring for the steps.

    Options: ``overrides`` (column types by name), ``null_marker``, ``cap``
    (bytes of an export file), ``partitions`` (tasks that the rows are dealt to
    before the export), ``split_on`` (column of parallel source reads),
    ``mapping`` (the table's mapping row, when already resolved) and
    ``resume_from`` and ``source_database`` (to tell tables of the same name
    apart; their files are then staged in a folder of that database).

    ``resume_from`` (a step name) restarts a stopped run: with ``stage``,
    ``create`` or ``load`` the export of the earlier run is reused when its
    manifest says it finished, and the run goes on from there; otherwise the
    table is exported again. Describe always runs, as it is cheap and the
    later steps need its column list.
    """
    filled = _fill_new_table(spark, config, catalog, source, source_table, stage_root, targets, log, **options)
    _replace_targets(targets, [filled])
    return filled.result


def migrate_together(
    spark: SparkSession,
    config: DataFrame,
    catalog: DataFrame,
    source,
    source_tables: list[str],
    stage_root: str,
    targets: TargetCatalog,
    log: RunLog,
) -> list[MigrationResult]:
    """Full refresh of several tables whose targets are replaced together, once all are loaded, or not at all."""
    filled: list[_Filled] = []
    try:
        for name in source_tables:
            filled.append(_fill_new_table(spark, config, catalog, source, name, stage_root, targets, log))
    except StepFailed as exc:
        for f in filled:
            targets.abandon(f.fresh)
            f.steps.failed("load", RuntimeError(f"not replaced, as {exc.step} of another table failed"))
        raise
    _replace_targets(targets, filled)
    return [f.result for f in filled]


def rerun_each(
    spark: SparkSession,
    config: DataFrame,
    catalog: DataFrame,
    source,
    stage_root: str,
    targets: TargetCatalog,
    log: RunLog,
    to_resume: DataFrame,
    overrides: Callable[[str], dict[str, str] | None] | None = None,
) -> dict[str, MigrationResult | StepFailed]:
    """Take every table of ``to_resume`` (the output of ``resume_after_stop``) on from its step; what became of each.

    A table key (trimmed, upper-cased names) covers every mapping spelling of
    the table; each is rerun. The work list is small metadata (mapped tables).
    """
    keyed = config.select(
        "source_table", F.upper(F.trim("source_database")).alias("_db"), F.upper(F.trim("source_table")).alias("_tbl")
    ).distinct()
    work = (
        keyed.join(to_resume, (F.col("_db") == F.col("source_database")) & (F.col("_tbl") == to_resume["source_table"]))
        .select(keyed["source_table"].alias("name"), "resume_step")
        .distinct()
        .orderBy("name")
        .collect()
    )
    found: dict[str, MigrationResult | StepFailed] = {}
    for row in work:
        try:
            found[row["name"]] = migrate_table(
                spark, config, catalog, source, row["name"], stage_root, targets, log,
                overrides=overrides(row["name"]) if overrides else None, resume_from=row["resume_step"],
            )
        except StepFailed as exc:
            found[row["name"]] = exc
    return found


def resume_stopped(spark: SparkSession, *args, **options) -> DataFrame:
    """``rerun_each`` with one outcome row per rerun, as in ``migrate_all_mapped``."""
    outcomes = []
    for name, done in rerun_each(spark, *args, **options).items():
        if isinstance(done, StepFailed):
            outcomes.append((name, done.source_database, None, FAILED, done.step, None, done.message))
        else:
            target = ".".join(str(done.mapping[c]) for c in ("target_database", "target_schema", "target_table"))
            outcomes.append((name, done.mapping["source_database"], target, OK, None, done.rows_loaded, None))
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)


def migrate_databases(
    spark: SparkSession,
    config: DataFrame,
    catalog: DataFrame,
    source,
    stage_root: str,
    targets: TargetCatalog,
    log: RunLog,
) -> dict[tuple[str, str], MigrationResult]:
    """Full refresh of every mapped table of every source database, keyed by (database, table).

    A table is known by both names, so tables of one name in several databases
    each get the target of their own mapping. The first table that fails ends
    the run. The work list is small metadata.
    """
    tables = config.select("source_database", "source_table").distinct().orderBy("source_database", "source_table").collect()
    return {
        (r["source_database"], r["source_table"]): migrate_table(
            spark, config, catalog, source, r["source_table"], stage_root, targets, log, source_database=r["source_database"]
        )
        for r in tables
    }


def primary_split_columns(indices: DataFrame) -> dict[tuple[str, str], str]:
    """First primary index column of every table, keyed by (database, table) upper-cased without trailing blanks.

    One row per table reaches the driver: the split column of each source
    table a migration wave reads in parallel ranges.
    """
    first = (
        primary_index_columns(indices)
        .select(
            F.upper(F.rtrim("database_name")).alias("db"),
            F.upper(F.rtrim("table_name")).alias("tbl"),
            F.substring_index("pi_columns", ",", 1).alias("col"),
        )
        .groupBy("db", "tbl")
        .agg(F.min("col").alias("col"))
        .collect()
    )
    return {(r["db"], r["tbl"]): r["col"] for r in first}


OUTCOME_SCHEMA = (
    "source_table string, source_database string, target_name string, status string, "
    "failed_step string, rows_loaded bigint, message string"
)


def _fail_missing(source, log: RunLog, mappings: list[Row]) -> dict[str, tuple]:
    """Outcome rows, by name, of the mapped tables that the source lacks; their failures are logged in one write."""
    # Names with NULL parts can't be looked up.
    tables = {r["source_table"]: (r["source_database"], r["source_table"]) for r in mappings if None not in (r["source_database"], r["source_table"])}
    missing = source.missing(list(tables.values())) if hasattr(source, "missing") else set()
    outcomes, rows = {}, []
    for name, (database, table) in tables.items():
        if (database, table) in missing:
            message = f"{SourceTableNotFound.__name__}: {SourceTableNotFound(database, table)}"
            rows.append(log.row(database, table, STEPS[0], FAILED, message=message))
            outcomes[name] = (name, database or None, None, FAILED, STEPS[0], None, message)
    log.append(rows)
    return outcomes


def migrate_all_mapped(
    spark: SparkSession,
    config: DataFrame,
    catalog: DataFrame,
    source,
    stage_root: str,
    targets: TargetCatalog,
    log: RunLog,
    overrides: Callable[[str], dict[str, str] | None] | None = None,
    parallelism: int = 1,
    cap: int = DEFAULT_FILE_CAP,
    indices: DataFrame | None = None,
) -> DataFrame:
    """Full refresh of every source table the mapping names; one outcome row per table.

    Tables run ``parallelism`` at a time (Spark runs their jobs side by
    side); one table failing does not stop the others. The work list is the
    distinct mapped source names, which is small metadata. Mappings often name
    many tables that the source no longer has: a source that can tell these is
    asked once for all, so they cost no jobs of their own. With the index
    catalog, each table's first primary index column is its split column for
    sources that read in parallel ranges.
    """
    split_columns = primary_split_columns(indices) if indices is not None else {}
    # Resolve every name's mapping in one job; names whose targets coincide
    # run one after another in the same worker, so two loads never swap
    # into one target at the same time.
    resolved = mapping_resolution(config).orderBy("source_table").collect()
    missing = _fail_missing(source, log, resolved)
    groups: dict[tuple, list[Row]] = {}
    for r in resolved:
        if r["source_table"] not in missing:
            key = tuple((r[c] or "").strip().upper() for c in ("target_database", "target_schema", "target_table"))
            groups.setdefault(key, []).append(r)

    def run(mapping: Row) -> tuple:
        name = mapping["source_table"]
        table_key = ((mapping["source_database"] or "").rstrip().upper(), (name or "").rstrip().upper())
        try:
            res = migrate_table(
                spark, config, catalog, source, name, stage_root, targets, log,
                overrides=overrides(name) if overrides else None, cap=cap, split_on=split_columns.get(table_key), mapping=mapping,
            )
            m = res.mapping
            target = f"{m['target_database']}.{m['target_schema']}.{m['target_table']}"
            return (name, m["source_database"], target, OK, None, res.rows_loaded, None)
        except StepFailed as exc:
            return (name, exc.source_database, None, FAILED, exc.step, None, exc.message)
        except Exception as exc:
            return (name, None, None, FAILED, None, None, getattr(source, "redact", str)(f"{type(exc).__name__}: {exc}"))

    def run_group(mappings: list[Row]) -> list[tuple]:
        return [run(m) for m in mappings]

    if parallelism > 1:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            outcomes = [o for batch in pool.map(run_group, groups.values()) for o in batch]
    else:
        outcomes = [o for mappings in groups.values() for o in run_group(mappings)]
    return spark.createDataFrame([*missing.values(), *outcomes], OUTCOME_SCHEMA)
