"""Checking a migration: row counts, per-column counts and lossless round trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_counts(source: DataFrame, target: DataFrame, source_table: str) -> DataFrame:
    """One row comparing the source's and the target's row counts."""
    s, t = source.count(), target.count()
    return source.sparkSession.createDataFrame(
        [(source_table, s, t, s == t)], "source_table string, source_rows bigint, target_rows bigint, matched boolean"
    )


def _narrow(c: Column, dt: T.DataType) -> Column:
    """A value of at most 16 bytes that stands for ``c`` when distinct values are counted: two hashes for wide types."""
    if not isinstance(dt, (T.StringType, T.BinaryType, T.ArrayType, T.StructType)):
        return c
    return F.when(c.isNotNull(), F.struct(F.xxhash64(c).alias("a"), F.xxhash64(F.lit(1), c).alias("b")))


def _column_counts(df: DataFrame, prefix: str) -> DataFrame:
    fields = df.columns
    narrow = df.select(*[_narrow(F.col(f"`{f.name}`"), f.dataType).alias(f"v{i}") for i, f in enumerate(df.schema.fields)])
    aggs = []
    for i in range(len(fields)):
        aggs += [F.count(f"v{i}").alias(f"n{i}"), F.count_distinct(f"v{i}").alias(f"d{i}")]
    stats = narrow.agg(*aggs)
    stack = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', n{i}, d{i}" for i, c in enumerate(fields))
    return stats.selectExpr(
        f"stack({len(fields)}, {stack}) as (column_name, {prefix}_non_null, {prefix}_distinct)"
    ).withColumn("_key", F.lower("column_name"))


def column_checksums(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per source column: non-null and distinct counts on both sides, paired by name ignoring case."""
    s = _column_counts(source, "source")
    t = _column_counts(target, "target").drop("column_name")
    joined = s.join(t, "_key", "left")
    matched = (F.col("source_non_null") == F.col("target_non_null")) & (
        F.col("source_distinct") == F.col("target_distinct")
    )
    return joined.select(
        "column_name",
        "source_non_null",
        "target_non_null",
        "source_distinct",
        "target_distinct",
        F.coalesce(matched, F.lit(False)).alias("matched"),
    )


def roundtrip_diff(source: DataFrame, back: DataFrame, key: str) -> DataFrame:
    """Rows whose copy count differs between ``source`` and ``back`` (compared as multisets).

    ``side`` is ``source_only`` when the source holds more copies, else
    ``file_only``; ``copies`` is the difference. Empty for a lossless round
    trip. ``back`` is bound to ``source``'s column names by position. Both
    sides go through one aggregation on all columns (NULLs equal, arrays,
    structs and binary by content), so repeated rows collapse before the
    single shuffle.
    """
    back = back.toDF(*source.columns)
    cols = [F.col(f"`{c}`") for c in source.columns]
    tagged = source.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_f")).unionByName(
        back.select(*cols, F.lit(0).alias("_s"), F.lit(1).alias("_f"))
    )
    counts = tagged.groupBy(*cols).agg(F.sum("_s").alias("_ns"), F.sum("_f").alias("_nf"))
    differ = counts.filter(F.col("_ns") != F.col("_nf"))
    return differ.select(
        F.when(F.col("_ns") > F.col("_nf"), F.lit("source_only")).otherwise(F.lit("file_only")).alias("side"),
        F.col(f"`{key}`"),
        F.abs(F.col("_ns") - F.col("_nf")).cast("long").alias("copies"),
    )


def record_differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Every key whose target rows differ from its source row: (key, difference, target_rows, changed_columns).

    ``source`` has a row per key and no NULL keys; ``target`` has the same
    columns by position. ``difference`` is ``missing`` (source only), ``extra``
    (target only), ``changed`` (some target row differs; ``changed_columns``
    names where, in column order) or ``repeated`` (several rows, all equal to the
    source's). NULL equals NULL only. Target rows without a key are one ``extra`` group.
    """
    target = target.toDF(*source.columns)
    others = [c for c in source.columns if c.lower() != key.lower()]
    pack = lambda df, name: df.select(F.col(key).alias("_key"), F.struct(*[F.col(f"`{c}`") for c in others]).alias(name))
    ours, theirs = pack(source, "_s"), pack(target, "_t")
    differs = [(~F.col("_s")[c].eqNullSafe(F.col("_t")[c])).alias(f"_{i}") for i, c in enumerate(others)]
    # Rows without a key pair with nothing; kept out of the join, they can't gather in one task.
    paired = theirs.where(F.col("_key").isNotNull()).join(ours, "_key", "left").select("_key", F.col("_s").isNotNull().alias("_known"), *differs)
    found = paired.groupBy("_key").agg(
        F.count(F.lit(1)).alias("target_rows"), F.max("_known").alias("_known"), *[F.max(f"_{i}").alias(f"_{i}") for i in range(len(others))]
    )
    changed = F.filter(F.array(*[F.when(F.col(f"_{i}"), F.lit(c.lower())) for i, c in enumerate(others)]), lambda c: c.isNotNull())
    kind = F.when(~F.col("_known"), "extra").when(F.size(changed) > 0, "changed").when(F.col("target_rows") > 1, "repeated")
    found = found.select("_key", kind.alias("difference"), "target_rows", F.when(kind == "changed", changed).alias("changed_columns")).where("difference is not null")
    none = F.lit(None).cast("array<string>").alias("changed_columns")
    missing = ours.select("_key").join(theirs.select("_key"), "_key", "left_anti").select("_key", F.lit("missing").alias("difference"), F.lit(0).cast("long").alias("target_rows"), none)
    keyless = theirs.where(F.col("_key").isNull()).agg(F.count(F.lit(1)).alias("target_rows")).where("target_rows > 0")
    keyless = keyless.select(F.lit(None).cast(source.schema[key].dataType).alias("_key"), F.lit("extra").alias("difference"), "target_rows", none)
    return found.unionByName(missing).unionByName(keyless).withColumnRenamed("_key", key.lower())
