"""Operators over the shared export/stage folder, listed record by record.

Input is a records frame ``(object_key, record_no, record[, staged_at])``
(see ``wareshift.sources.stage``). A record listed twice under the same
object and position counts once. Grouping by object is done in two stages
(first by object and position, then by object), so one huge object never
lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareshift.functions.names import last_segment
from wareshift.sources.stage import distinct_records, table_objects

EXPORT_MARK = "_export"


def stage_inventory(records: DataFrame) -> DataFrame:
    """Each object's table, distinct record count and earliest arrival."""
    per_record = records.groupBy("object_key", "record_no").agg(F.min("staged_at").alias("_at"))
    per_object = per_record.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("records"), F.min("_at").alias("staged_at")
    )
    seg = last_segment("object_key")
    table_name = F.when(F.contains(seg, F.lit(EXPORT_MARK)), F.substring_index(seg, EXPORT_MARK, 1))
    return per_object.select("object_key", table_name.alias("table_name"), "records", "staged_at")


def stage_duplicate_records(records: DataFrame) -> DataFrame:
    """(object, position) pairs listed two or more times, with the number of listings."""
    return (
        records.groupBy("object_key", "record_no")
        .agg(F.count(F.lit(1)).alias("listings"))
        .filter(F.col("listings") >= 2)
    )


def stage_old_copies(records: DataFrame) -> DataFrame:
    """File names found under two or more object keys, and whether all copies hold the same records.

    Copies are identical exactly when every distinct (record_no, record)
    pair of the file name occurs in all of its objects, which needs only
    counts: no pairs of objects are formed and no record sets are collected.
    """
    pairs = records.select(
        last_segment("object_key").alias("file_name"), "object_key", "record_no", "record"
    ).distinct()
    objects = pairs.select("file_name", "object_key").distinct().groupBy("file_name").agg(
        F.count(F.lit(1)).alias("keys")
    )
    spread = pairs.groupBy("file_name", "record_no", "record").agg(F.count(F.lit(1)).alias("_holders"))
    least = spread.groupBy("file_name").agg(F.min("_holders").alias("_least"))
    return (
        objects.filter(F.col("keys") >= 2)
        .join(least, "file_name")
        .select("file_name", "keys", (F.col("_least") == F.col("keys")).alias("identical"))
    )


def stage_files(records: DataFrame, table: str, source_prefix: str, stage_prefix: str) -> DataFrame:
    """One table's objects re-keyed under its stage prefix: (stage_key, record_no, record).

    Objects under ``source_prefix`` are picked by the anchored name rule of
    ``table_objects``; a key's part below the prefix is kept, so sub-folders
    survive.
    """
    src = source_prefix if source_prefix.endswith("/") else source_prefix + "/"
    dst = stage_prefix if stage_prefix.endswith("/") else stage_prefix + "/"
    inside = records.filter(F.startswith(F.col("object_key"), F.lit(src)))
    picked = distinct_records(table_objects(inside, table))
    below = F.substring(F.col("object_key"), len(src) + 1, 1 << 30)
    return picked.select(F.concat(F.lit(dst), below).alias("stage_key"), "record_no", "record")


def stage_reload_plan(records: DataFrame) -> DataFrame:
    """Which copy of each export file a load should read, and which copies to skip.

    Objects are grouped by file name (the last path segment); the copy that
    arrived last (then the greatest key) is loaded, every other copy of the
    same file name is skipped, so a recursive load reads each file once.
    """
    seg = last_segment("object_key")
    objects = records.groupBy("object_key").agg(F.min("staged_at").alias("staged_at"))
    keyed = objects.select(seg.alias("file_name"), "object_key", "staged_at")
    newest = keyed.groupBy("file_name").agg(
        F.max(F.struct("staged_at", "object_key")).alias("_n"), F.count(F.lit(1)).alias("copies")
    )
    table_name = F.when(F.contains(F.col("file_name"), F.lit(EXPORT_MARK)), F.substring_index("file_name", EXPORT_MARK, 1))
    return keyed.join(newest, "file_name").select(
        table_name.alias("table_name"),
        "file_name",
        "object_key",
        "staged_at",
        "copies",
        F.when(F.col("object_key") == F.col("_n.object_key"), F.lit("load")).otherwise(F.lit("skip")).alias("action"),
    )


def counted_records(records: DataFrame) -> DataFrame:
    """The records that a load of the whole folder takes: (source_table, object_key, record_no, record).

    An object named ``<table>_export...`` and ending in ``.csv`` (in any case)
    belongs to that table; other objects are left out. Of objects with the same
    file name only the one staged last counts, then the one with the greatest
    key. A record listed twice counts once.
    """
    seg = last_segment("object_key")
    exports = records.where(F.contains(seg, F.lit(EXPORT_MARK)) & F.endswith(F.lower(seg), F.lit(".csv")))
    arrived = exports.groupBy("object_key").agg(F.max("staged_at").alias("staged_at"))
    newest = arrived.groupBy(seg.alias("_file")).agg(F.max(F.struct("staged_at", "object_key"))["object_key"].alias("object_key"))
    taken = distinct_records(exports.join(newest.select("object_key"), "object_key", "left_semi"))
    return taken.select(F.substring_index(seg, EXPORT_MARK, 1).alias("source_table"), "object_key", "record_no", "record")


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Rejected records per object and reason."""
    return rejected.groupBy("object_key", "reason").agg(F.count(F.lit(1)).alias("records"))
