"""The migration step log: writing it, and the questions operators ask of it.

Each run migrates tables in turn; each table passes the steps describe,
export, stage, create and load. The log has one row per step outcome (and,
from other writers, ``STARTED`` rows). Log rows may be written twice under
new ids and may arrive late, so every query here is insensitive to repeats
and to arrival order. Statuses are compared trimmed and upper-cased.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareshift.functions.names import clean_key

STEPS = ("describe", "export", "stage", "create", "load")
OK, FAILED, STARTED = "OK", "FAILED", "STARTED"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("source_database", T.StringType(), False),
        T.StructField("source_table", T.StringType(), False),
        T.StructField("step", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("logged_at", T.TimestampNTZType(), False),
        T.StructField("message", T.StringType(), True),
    ]
)


def _status(c: str = "status"):
    return F.upper(F.trim(F.col(c)))


class RunLog:
    """Appends one row per step outcome to a Parquet log table at ``path``.

    Every append goes to its own sub-folder, so runs and tables logging at
    the same time (threads or separate applications) never share a commit
    folder. Rows carry no paths or connection options. ``run_id``
    identifies the run; tables migrated together share it.
    """

    def __init__(self, spark: SparkSession, path: str, run_id: int | None = None):
        self.spark = spark
        self.path = path
        self.run_id = run_id if run_id is not None else time.time_ns() // 1000

    def row(self, source_database: str, source_table: str, step: str, status: str, row_count: int | None = None,
            message: str | None = None) -> tuple:
        """One log row, stamped now."""
        return (
            uuid.uuid4().int >> 65,
            self.run_id,
            source_database,
            source_table,
            step,
            status,
            row_count,
            datetime.now(),
            message,
        )

    def append(self, rows: list[tuple]) -> None:
        """Append rows made by ``row`` in one small write."""
        if rows:
            folder = f"{self.path}/append-{uuid.uuid4().hex}"
            self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(folder)

    def write(self, source_database: str, source_table: str, step: str, status: str, row_count: int | None = None,
              message: str | None = None) -> None:
        """Append one row now."""
        self.append([self.row(source_database, source_table, step, status, row_count, message)])

    def read(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(self.path)

    def rows_of_run(self) -> DataFrame:
        return self.read().filter(F.col("run_id") == F.lit(self.run_id))


def run_status_latest(log: DataFrame) -> DataFrame:
    """Latest state of every (table, step): greatest run, then time, outcome before STARTED, then id."""
    status = _status()
    outcome_first = status.isin(OK, FAILED).cast("int")
    keyed = log.select(
        clean_key("source_database").alias("source_database"),
        clean_key("source_table").alias("source_table"),
        "step",
        F.struct(F.col("run_id"), F.col("logged_at"), outcome_first.alias("o"), F.col("log_id")).alias("_order"),
        F.struct(status.alias("status"), F.col("run_id"), F.col("logged_at")).alias("_row"),
    )
    latest = keyed.groupBy("source_database", "source_table", "step").agg(F.max_by("_row", "_order").alias("r"))
    return latest.select("source_database", "source_table", "step", "r.status", "r.run_id", "r.logged_at")


def run_failures(log: DataFrame) -> DataFrame:
    """Every failed step once, with its message and earliest log time."""
    failed = log.filter(_status() == FAILED)
    return failed.groupBy("run_id", "source_database", "source_table", "step", "message").agg(
        F.min("logged_at").alias("logged_at")
    ).select("run_id", "source_database", "source_table", "step", "message", "logged_at")


def run_durations(log: DataFrame) -> DataFrame:
    """Seconds from a step's first STARTED row to its first outcome row, per run and table."""
    status = _status()
    per_step = log.groupBy("run_id", "source_database", "source_table", "step").agg(
        F.min(F.when(status == STARTED, F.col("logged_at"))).alias("_start"),
        F.min(F.when(status.isin(OK, FAILED), F.col("logged_at"))).alias("_end"),
        F.max(status == FAILED).alias("_failed"),
    )
    done = per_step.filter(F.col("_start").isNotNull() & F.col("_end").isNotNull())
    return done.select(
        "run_id",
        "source_database",
        "source_table",
        "step",
        F.when(F.col("_failed"), F.lit(FAILED)).otherwise(F.lit(OK)).alias("status"),
        (F.timestamp_diff("MICROSECOND", F.col("_start"), F.col("_end")) / F.lit(1_000_000.0)).alias("seconds"),
    )


def resume_after_stop(log: DataFrame, config: DataFrame) -> DataFrame:
    """Every mapped table not fully loaded in its latest run, and the step to restart from."""
    tables = config.select(
        clean_key("source_database").alias("source_database"), clean_key("source_table").alias("source_table")
    ).distinct()
    keyed = log.select(
        clean_key("source_database").alias("source_database"),
        clean_key("source_table").alias("source_table"),
        "run_id",
        F.lower(F.trim("step")).alias("step"),
        (_status() == OK).alias("_ok"),
    )
    # Step flags per (table, run), then the latest run's flags per table: two
    # aggregations with map-side partial results, so a table with a very
    # long history never lands in one task.
    per_run = keyed.groupBy("source_database", "source_table", "run_id").agg(
        *[F.max(F.col("_ok") & (F.col("step") == s)).alias(f"_{s}") for s in STEPS]
    )
    flags = F.struct(*[F.col(f"_{s}") for s in STEPS])
    latest = per_run.groupBy("source_database", "source_table").agg(
        F.max("run_id").alias("last_run_id"), F.max_by(flags, "run_id").alias("f")
    )
    done = latest.select("source_database", "source_table", "last_run_id", *[F.col(f"f._{s}").alias(f"_{s}") for s in STEPS])
    resume = F.when(F.col(f"_{STEPS[-1]}"), F.lit(None).cast("string"))
    for s in STEPS:
        resume = resume.when(~F.col(f"_{s}"), F.lit(s))
    progressed = done.select("source_database", "source_table", "last_run_id", resume.alias("resume_step"))
    out = tables.join(progressed, ["source_database", "source_table"], "left").select(
        "source_database",
        "source_table",
        "last_run_id",
        F.when(F.col("last_run_id").isNull(), F.lit(STEPS[0])).otherwise(F.col("resume_step")).alias("resume_step"),
    )
    return out.filter(F.col("resume_step").isNotNull())


def run_count_mismatches(log: DataFrame) -> DataFrame:
    """Tables whose successful load in a run holds a different row count than their export.

    Uses the ``OK`` rows of the export and load steps of each run and table
    (names trimmed and upper-cased); repeated log rows agree, so the largest
    count per step is taken. A run that exported but has no successful load
    is listed with a NULL ``loaded_rows``.
    """
    status = _status()
    step = F.lower(F.trim("step"))
    ok = log.filter((status == OK) & step.isin("export", "load"))
    per_run = ok.groupBy(
        "run_id",
        clean_key("source_database").alias("source_database"),
        clean_key("source_table").alias("source_table"),
    ).agg(
        F.max(F.when(step == "export", F.col("row_count"))).alias("exported_rows"),
        F.max(F.when(step == "load", F.col("row_count"))).alias("loaded_rows"),
        F.max((step == "export").cast("int")).alias("_exported"),
    )
    return per_run.filter(
        (F.col("_exported") == 1) & ~F.coalesce(F.col("exported_rows") == F.col("loaded_rows"), F.lit(False))
    ).select("run_id", "source_database", "source_table", "exported_rows", "loaded_rows")
