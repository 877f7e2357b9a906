"""Staging one table's export files from a shared folder.

Other producers drop export files of many tables into one shared folder,
at any depth. Staging picks the files of one table by the anchored name rule
(last segment starts with ``<table>_export``, ends with ``.csv`` in any case)
and writes their records under the table's stage prefix, one sub-folder per
source object (``source_object=<path below the shared folder>``), records in
their original order, each ending in a line feed. The prefix is replaced as a
whole, so files staged by earlier runs do not linger.

A file is read by one task and its records stay in that task in order, so
staging needs no shuffle; the write only sorts each task's records by object
and position.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.functions.csv import FILE_RECORD
from wareshift.sources.stage import read_stage_records, table_objects

OBJECT_COLUMN = "source_object"


def _path_only(uri: str) -> str:
    """A folder as it appears inside file URIs: scheme and authority dropped, ending in '/'."""
    parsed = urlparse(uri)
    path = parsed.path if parsed.scheme else uri
    return "/" + path.strip("/") + "/"


def stage_folder(spark: SparkSession, shared_folder: str, stage_prefix: str, table: str) -> DataFrame:
    """Stage ``table``'s files from ``shared_folder`` under ``stage_prefix``; returns what was staged.

    The result has one row per staged record: ``source_object`` (path below
    the shared folder), ``record_no`` and ``record``.
    """
    base = _path_only(shared_folder)
    # Only this table's files are listed, so that another's can't be too large to stage it.
    name = re.sub(r"([\\*?{}\[\]^,])", r"\\\1", table)
    records = table_objects(read_stage_records(spark, shared_folder, glob=f"{name}_export*.[cC][sS][vV]"), table)
    below = F.expr("substring(object_key, instr(object_key, '{}') + {})".format(base.replace("'", "''"), len(base)))
    staged = records.select(below.alias(OBJECT_COLUMN), "record_no", "record")
    _write(staged.sortWithinPartitions(OBJECT_COLUMN, "record_no"), stage_prefix)
    return read_staged(spark, stage_prefix)


def _write(ordered: DataFrame, stage_prefix: str) -> None:
    # A column that may be NULL would make the writer sort once more, by object alone.
    (
        ordered.select("record", F.coalesce(OBJECT_COLUMN, F.lit("")).alias(OBJECT_COLUMN))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(OBJECT_COLUMN)
        .option("compression", "none")
        .text(stage_prefix)
    )


def write_staged(records: DataFrame, stage_prefix: str) -> None:
    """Write (source_object, record_no, record) under ``stage_prefix`` as ``stage_folder`` does, in place of what was there.

    The records may lie in any order. Tasks take ranges of them, so a large
    object is spread over several files, whose names are in the order of its
    records.
    """
    ordered = records.repartitionByRange(OBJECT_COLUMN, "record_no").sortWithinPartitions(OBJECT_COLUMN, "record_no")
    _write(ordered, stage_prefix)


def read_staged(spark: SparkSession, stage_prefix: str) -> DataFrame:
    """Records under a stage prefix written by ``stage_folder``: source object, position and text."""
    files = spark.read.schema(f"value string, {OBJECT_COLUMN} string").text(stage_prefix, wholetext=True)
    found = F.regexp_extract_all("value", F.lit(FILE_RECORD), 1)
    records = F.slice(found, 1, F.size(found) - 1)
    return files.select(OBJECT_COLUMN, F.posexplode(records).alias("pos", "record")).select(
        OBJECT_COLUMN, (F.col("pos") + 1).cast("long").alias("record_no"), "record"
    )
