"""Structured Streaming jobs: continuous staging loads and live run progress.

Both write through ``foreachBatch`` into folders keyed by batch id with
overwrite, so a batch replayed after a stop rewrites the same folder: with
the query's checkpoint (offsets and state) this gives exactly-once output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All batch folders under ``root`` as one frame (with the ``batch_id`` column)."""
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def latest_per_key(batches: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """For update-mode output: each key's row from the highest batch."""
    row = F.struct(*[F.col(c) for c in columns])
    return (
        batches.groupBy(key)
        .agg(F.max_by(row, F.col(BATCH_COLUMN)).alias("r"))
        .select(key, *[F.col(f"r.{c}").alias(c) for c in columns])
    )
