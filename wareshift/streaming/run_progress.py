"""Live progress of migration runs from the step log.

One streaming aggregation per run keeps, in its state, the set of tables
that logged anything, the set of tables whose load succeeded, the set of
failed (table, step) pairs, and the latest log time. Sets make repeated log
rows count once and arrival order irrelevant; each run's state is bounded by
the tables it touches, not by its log rows. Each micro-batch writes the runs
it changed; the current view is each run's latest update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wareshift.functions.names import clean_key
from wareshift.operators.runlog import FAILED, LOG_SCHEMA, OK
from wareshift.streaming import BATCH_COLUMN, batch_path, latest_per_key, read_batches

PROGRESS_COLUMNS = ["tables_started", "tables_loaded", "failed_steps", "last_logged_at"]
PROGRESS_DDL = (
    "run_id bigint, tables_started bigint, tables_loaded bigint, failed_steps bigint, "
    f"last_logged_at timestamp_ntz, {BATCH_COLUMN} bigint"
)


def run_progress(log: DataFrame) -> DataFrame:
    """Per-run progress of a (streaming or batch) step log."""
    status = F.upper(F.trim("status"))
    table = F.struct(clean_key("source_database").alias("db"), clean_key("source_table").alias("tbl"))
    step = F.lower(F.trim("step"))
    agg = log.groupBy("run_id").agg(
        F.collect_set(table).alias("_started"),
        F.collect_set(F.when((step == "load") & (status == OK), table)).alias("_loaded"),
        F.collect_set(F.when(status == FAILED, F.struct(table.alias("t"), step.alias("s")))).alias("_failed"),
        F.max("logged_at").alias("last_logged_at"),
    )
    return agg.select(
        "run_id",
        F.size("_started").cast("long").alias("tables_started"),
        F.size("_loaded").cast("long").alias("tables_loaded"),
        F.size("_failed").cast("long").alias("failed_steps"),
        "last_logged_at",
    )


def start_run_progress(log_stream: DataFrame, output_path: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Start tracking run progress; each batch writes the runs it updated under ``output_path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(output_path, batch_id))

    writer = (
        run_progress(log_stream)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_progress(spark: SparkSession, output_path: str) -> DataFrame:
    """Each run's latest progress row."""
    batches = read_batches(spark, output_path, PROGRESS_DDL)
    return latest_per_key(batches, "run_id", PROGRESS_COLUMNS)


def log_table_stream(spark: SparkSession, root: str, name: str = "run_log") -> DataFrame:
    """The step-log table ``name`` of the folder ``root`` as a stream, be it one file or a folder to which files are added."""
    # A stream takes a single file by a pattern only; this one fits no other name.
    return log_stream(spark, f"{root.rstrip('/')}/{name}.parque[t]")


def log_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Step-log files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)
