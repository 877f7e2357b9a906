"""Staged objects as records: (object_key, record_no, record).

A stage is a folder (any Hadoop filesystem URI) where export files of many
tables arrive. Loading works on records, so that every record keeps its
object and position for quarantine and de-duplication. Files are read whole,
one file per row, and cut into records at line feeds outside quotes; export
files are capped in size, so a row stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.functions.csv import FILE_RECORD
from wareshift.functions.names import last_segment


# Largest staged file read whole into one row. Export files are capped at
# 50 MiB; anything far larger is refused rather than held in one task.
MAX_STAGED_FILE_BYTES = 1 << 30


class StagedFileTooLarge(ValueError):
    """A staged file is larger than one task may hold as a single text value."""


def _check_file_sizes(spark: SparkSession, path: str, recursive: bool, glob: str | None, limit: int) -> None:
    listing = spark.read.format("binaryFile")
    if recursive:
        listing = listing.option("recursiveFileLookup", "true")
    if glob:
        listing = listing.option("pathGlobFilter", glob)
    largest = listing.load(path).agg(F.max("length").alias("m")).first()["m"]
    if largest is not None and largest > limit:
        raise StagedFileTooLarge(f"a staged file under {path} holds {largest} bytes, more than {limit}")


def read_stage_records(
    spark: SparkSession,
    path: str,
    *,
    recursive: bool = True,
    glob: str | None = None,
    max_file_bytes: int = MAX_STAGED_FILE_BYTES,
) -> DataFrame:
    """Every record of every file under ``path`` with its 1-based position in the file.

    File sizes are checked first from the listing (contents are not read),
    so a file too large to hold in one task fails clearly up front.
    """
    _check_file_sizes(spark, path, recursive, glob, max_file_bytes)
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("object_key"), "value")
    found = F.regexp_extract_all("value", F.lit(FILE_RECORD), 1)
    # The pattern also matches the empty text at the very end; drop that match.
    records = F.slice(found, 1, F.size(found) - 1)
    return raw.select("object_key", F.posexplode(records).alias("pos", "record")).select(
        "object_key", (F.col("pos") + 1).cast("long").alias("record_no"), "record"
    )


def table_objects(records: DataFrame, table: str) -> DataFrame:
    """Records of the objects exported for ``table``, at any depth.

    An object belongs to the table when the last segment of its key starts
    with ``<table>_export`` (case-sensitive) and ends with ``.csv`` in any
    case; the match is anchored, so ``DIS<table>_export`` objects stay out.
    """
    seg = last_segment("object_key")
    return records.filter(F.startswith(seg, F.lit(f"{table}_export")) & F.endswith(F.lower(seg), F.lit(".csv")))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (object_key, record_no): a record listed twice counts once."""
    return records.dropDuplicates(["object_key", "record_no"])
