"""Exporting tables as quoted comma-delimited files.

The export dialect is in ``wareshift.functions.csv``. Records are rendered by
JVM-side expressions and written with Spark's text writer, so an export is
one scan-project-write stage with no shuffle.

File size: Spark has no byte-based file roll-over, so ``export_sized_files``
gives every row a width class (the power of two bounding its record) and
sends each run of ``cap // 2**class`` consecutive rows of one class, within
one task, to its own file. Every file is at most ``cap`` bytes unless it holds
one record, and files fill up whatever the mix of row widths. It is one pass:
the null marker is checked while writing (a colliding marker fails the write
before it commits), and the row count, widest record and NUL flag are
observed on the way. ``size_export`` measures the same figures without
writing, for planning.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareshift.functions.csv import (
    DEFAULT_NULL_MARKER,
    FILE_RECORD,
    is_text,
    record,
    record_tokens,
    text_to_value,
    token_value,
)
from wareshift.sources.stage import read_stage_records

DEFAULT_FILE_CAP = 52_428_800  # 50 MiB per export file

# Null markers that sizing tries in order when the caller gives none: the
# first that no text value equals is used.
AUTO_NULL_MARKERS = ("\\N", "\\N\\N", "\\NULL\\N", "␀")

# Options under which Spark's CSV reader reads the export dialect back
# exactly, for text without NUL characters (the reader treats NUL next to a
# quote as an escape).
CSV_READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "pathGlobFilter": "part-*",
    "recursiveFileLookup": "true",
}
NUL = "\u0000"


class NullMarkerCollision(ValueError):
    """A text value equals the null marker, so it would come back as NULL."""


@dataclass(frozen=True)
class ExportPlan:
    rows: int
    null_marker: str
    max_record_bytes: int
    records_per_file: int
    cap: int
    ordinary_record_bytes: int | None = None
    ordinary_records_per_file: int | None = None
    has_nul: bool = True


def export_records(df: DataFrame, null_marker: str = DEFAULT_NULL_MARKER, *, fail_on_marker: bool = True) -> DataFrame:
    """Each row as one export record (column ``record``), without its line terminator."""
    return df.select(record(df.schema, null_marker, fail_on_marker=fail_on_marker).alias("record"))


def _text_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if is_text(f.dataType)]


def marker_collisions(df: DataFrame, marker: str) -> DataFrame:
    """Rows per top-level text column whose value equals ``marker`` exactly."""
    fields = _text_fields(df)
    if not fields:
        return df.sparkSession.createDataFrame([], "column_name string, rows bigint")
    sums = df.agg(
        *[F.sum((F.col(f"`{f.name}`") == F.lit(marker)).cast("long")).alias(f"_{i}") for i, f in enumerate(fields)]
    )
    stack = ", ".join(f"'{f.name}', coalesce(_{i}, 0L)" for i, f in enumerate(fields))
    return sums.selectExpr(f"stack({len(fields)}, {stack}) as (column_name, rows)")


def size_export(df: DataFrame, cap: int = DEFAULT_FILE_CAP, null_marker: str | None = None) -> ExportPlan:
    """One aggregate pass, without writing: row count, widest record and a null marker no text value equals.

    ``null_marker=None`` picks the first of ``AUTO_NULL_MARKERS`` free of
    collisions; a given marker that collides raises ``NullMarkerCollision``.
    """
    candidates = AUTO_NULL_MARKERS if null_marker is None else (null_marker,)
    texts = _text_fields(df)
    # Width of a record with every NULL field rendered as an empty marker,
    # plus the number of NULL fields: the width under a marker of length k
    # is then width + nulls * k.
    base = F.octet_length(record(df.schema, "", fail_on_marker=False)) + F.lit(1)
    nulls = sum((F.col(f"`{f.name}`").isNull().cast("int") for f in df.schema.fields), F.lit(0))
    lengths = sorted({len(m.encode("utf-8")) for m in candidates})
    hits = []
    for m in candidates:
        hit = F.lit(False)
        for f in texts:
            hit = hit | F.coalesce(F.col(f"`{f.name}`") == F.lit(m), F.lit(False))
        hits.append(hit)
    nul = F.lit(False)
    for f in texts:
        nul = nul | F.coalesce(F.contains(F.col(f"`{f.name}`"), F.lit(NUL)), F.lit(False))
    # Render each record once, then aggregate the narrow per-row figures.
    per_row = df.select(
        base.alias("_w"),
        nulls.alias("_n"),
        nul.alias("_nul"),
        *[h.alias(f"_m{j}") for j, h in enumerate(hits)],
    )
    width = {k: F.col("_w") + F.col("_n") * F.lit(k) for k in lengths}
    aggs = [F.count(F.lit(1)).alias("rows"), F.max("_nul").alias("nul")]
    aggs += [F.max(width[k]).alias(f"w{k}") for k in lengths]
    aggs += [F.max(f"_m{j}").alias(f"m{j}") for j in range(len(candidates))]
    stats = per_row.agg(*aggs).first()
    chosen = next((m for j, m in enumerate(candidates) if not stats[f"m{j}"]), None)
    if chosen is None:
        raise NullMarkerCollision(
            f"every null marker candidate {list(candidates)!r} equals some text value; pass another marker"
        )
    k = len(chosen.encode("utf-8"))
    widest = int(stats[f"w{k}"] or 1)
    return ExportPlan(
        rows=int(stats["rows"]),
        null_marker=chosen,
        max_record_bytes=widest,
        records_per_file=max(1, cap // widest),
        cap=cap,
        has_nul=bool(stats["nul"]),
    )


def export_row_cap(df: DataFrame, table_name: str, cap: int = DEFAULT_FILE_CAP, null_marker: str | None = None) -> DataFrame:
    """One row: the widest export record in bytes and the records a file may hold."""
    plan = size_export(df, cap, null_marker)
    schema = "table_name string, max_record_bytes bigint, records_per_file bigint"
    return df.sparkSession.createDataFrame([(table_name, plan.max_record_bytes, plan.records_per_file)], schema)


def write_records(df: DataFrame, path: str, null_marker: str, *, records_per_file: int | None = None) -> None:
    """Write ``df`` as export records under ``path``, replacing what was there."""
    writer = export_records(df, null_marker).write.mode("overwrite").option("compression", "none")
    if records_per_file:
        writer = writer.option("maxRecordsPerFile", records_per_file)
    writer.text(path)


def export_csv(df: DataFrame, path: str, null_marker: str = DEFAULT_NULL_MARKER) -> None:
    """Write quoted comma-delimited text without a header; a text value equal to the marker fails the write."""
    write_records(df, path, null_marker)


# Width classes are powers of two from 2**MIN_CLASS bytes; a row of class c
# is at most 2**c bytes wide, so a file holding at most cap // 2**c rows of
# class c stays within the cap.
MIN_CLASS = 7
SLOT_COLUMN = "slot"
_ROW_INDEX_MASK = (1 << 33) - 1


def _class_bound(c: Column) -> Column:
    """2**c as an exact long (c stays far below 53)."""
    return F.pow(F.lit(2.0), c).cast("long")


def _width_class(width: Column) -> Column:
    """Smallest power-of-two exponent whose bound is at least ``width``."""
    guess = F.greatest(F.lit(MIN_CLASS), F.ceil(F.log2(width)).cast("int"))
    return F.when(_class_bound(guess) < width, guess + 1).otherwise(guess)


def new_null_marker() -> str:
    """A null marker for one export, which text meets by an unlikely chance only."""
    return f"{DEFAULT_NULL_MARKER}{uuid.uuid4().hex[:8]}"


def export_sized_files(
    df: DataFrame,
    path: str,
    cap: int = DEFAULT_FILE_CAP,
    null_marker: str | None = None,
    *,
    partitions: int | None = None,
) -> ExportPlan:
    """Export in one pass, every file at most ``cap`` bytes unless it holds a single record.

    Each row gets a width class (the power of two bounding its record), each
    task orders its rows by class (a local sort, no shuffle), and each run of
    ``cap // 2**class`` consecutive rows of a class goes to its own file,
    under ``slot=<class>-<task>-<n>/``. Rows of a class are contiguous, so
    files fill up to the cap whatever the mix of widths. Row count, widest
    record and whether text holds NUL are observed during the write.

    Without ``null_marker`` the export makes one of its own. A text value equal
    to the marker raises ``NullMarkerCollision``. ``partitions`` deals the rows
    to so many tasks first, for a source in few files that can't be split.
    """
    marker = null_marker or new_null_marker()
    try:
        return _write_sized(df.repartition(partitions) if partitions else df, path, cap, marker)
    except Exception as exc:
        if "equals the null marker" in str(exc):
            raise NullMarkerCollision(f"a text value equals the null marker {marker!r}") from exc
        raise


def _write_sized(df: DataFrame, path: str, cap: int, marker: str) -> ExportPlan:
    texts = _text_fields(df)
    nul = F.lit(False)
    for f in texts:
        nul = nul | F.coalesce(F.contains(F.col(f"`{f.name}`"), F.lit(NUL)), F.lit(False))
    rendered = df.select(record(df.schema, marker).alias("record"), nul.alias("_nul"))
    classed = rendered.select(
        "record", "_nul", (F.octet_length("record") + F.lit(1)).alias("_w")
    ).withColumn("_c", _width_class(F.col("_w")))
    per_file = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(cap) / _class_bound(F.col("_c"))))
    index = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_INDEX_MASK))
    slotted = classed.sortWithinPartitions("_c").withColumn(
        SLOT_COLUMN,
        F.concat_ws(
            "-",
            F.lpad(F.col("_c").cast("string"), 2, "0"),
            F.spark_partition_id().cast("string"),
            F.floor(index / per_file).cast("string"),
        ),
    )
    observed = Observation("export")
    (
        slotted.observe(
            observed,
            F.count(F.lit(1)).alias("rows"),
            F.max("_w").alias("widest"),
            F.max("_nul").alias("nul"),
        )
        .select("record", SLOT_COLUMN)
        .write.mode("overwrite")
        # The whole prefix is replaced, whatever the session's overwrite mode.
        .option("partitionOverwriteMode", "static")
        .partitionBy(SLOT_COLUMN)
        .option("compression", "none")
        .text(path)
    )
    stats = observed.get
    widest = int(stats["widest"] or 1)
    return ExportPlan(
        rows=int(stats["rows"]),
        null_marker=marker,
        max_record_bytes=widest,
        records_per_file=max(1, cap // widest),
        cap=cap,
        has_nul=bool(stats["nul"]),
    )


def read_export(
    spark: SparkSession, path: str, schema: T.StructType, null_marker: str, *, exact: bool = True
) -> DataFrame:
    """Read export files back into ``schema`` (by position), failing on any malformed record.

    With ``exact`` the files are cut into records and fields by the export
    grammar itself, so every character a text value may hold (NUL included)
    comes back unchanged. Without it Spark's CSV reader is used, which is
    several times faster and exact for text without NUL characters; an
    export's plan says which applies (``ExportPlan.has_nul``).
    """
    if not exact:
        raw_schema = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(len(schema.fields))])
        raw = spark.read.schema(raw_schema).options(**CSV_READ_OPTIONS, nullValue=null_marker).csv(path)
        return raw.select(
            *[text_to_value(F.col(f"_c{i}"), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
        )
    n = len(schema.fields)
    records = read_stage_records(spark, path, glob="part-*").select(
        "object_key", "record_no", "record", record_tokens(F.col("record")).alias("_t")
    )
    tokens = F.col("_t")
    bad = (F.array_join(tokens, ",") != F.col("record")) | (F.size(tokens) != n)
    error = F.raise_error(
        F.concat(F.lit("malformed export record "), F.col("record_no").cast("string"), F.lit(" in "), F.col("object_key"))
    )
    fields = records.select(
        F.when(bad, error).otherwise(F.transform(tokens, lambda t: token_value(t, null_marker))).alias("_v")
    )
    return fields.select(
        *[
            text_to_value(F.element_at(F.col("_v"), i + 1), f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)
        ]
    )


def export_file_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per non-empty export file: its name (with its slot folder), size in bytes and record count."""
    files = (
        spark.read.option("pathGlobFilter", "part-*")
        .option("recursiveFileLookup", "true")
        .text(path, wholetext=True)
    )
    found = F.size(F.regexp_extract_all("value", F.lit(FILE_RECORD), 1)) - 1
    return files.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1).alias("file"),
        F.col("_metadata.file_size").alias("size_bytes"),
        found.cast("long").alias("records"),
    ).filter(F.col("size_bytes") > 0)
