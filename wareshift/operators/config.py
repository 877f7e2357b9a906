"""Operators over the mapping (config) table.

The mapping table's first five columns carry meaning by position: source
table, source database, target table, target database, target schema. Later
columns (load type, entry time, ...) are ignored by the migration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wareshift.functions.names import clean_key, name_key

MAPPING_FIELDS = ["source_table", "source_database", "target_table", "target_database", "target_schema"]


class MappingNotFound(LookupError):
    """No mapping row names the requested source table."""


def config_scan(table_map: DataFrame) -> DataFrame:
    """Every mapping row with its first five fields named by position; values unchanged."""
    if len(table_map.columns) < len(MAPPING_FIELDS):
        raise ValueError(f"a mapping table needs at least {len(MAPPING_FIELDS)} columns, got {table_map.columns}")
    return table_map.select(
        *[F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(table_map.columns, MAPPING_FIELDS)]
    )


def config_lookup(config: DataFrame, source_table: str) -> DataFrame:
    """Mapping rows whose source table equals ``source_table`` exactly (case and blanks count)."""
    return config.filter(F.col("source_table") == F.lit(source_table))


def config_first_match(config: DataFrame, source_table: str) -> DataFrame:
    """The one mapping a run uses: the first match in ascending order of all five fields.

    Raises ``MappingNotFound`` when no row matches. The returned frame is
    deterministic (a full sort key), so re-evaluating it gives the same row.
    """
    first = (
        config_lookup(config, source_table)
        .orderBy(*[F.col(c).asc_nulls_last() for c in MAPPING_FIELDS])
        .limit(1)
    )
    if not first.take(1):
        raise MappingNotFound(f"no mapping for source table {source_table!r}")
    return first


def resolve_mapping(config: DataFrame, source_table: str) -> Row:
    """The first-match mapping row of ``source_table`` (one small job); raises ``MappingNotFound``."""
    rows = (
        config_lookup(config, source_table)
        .orderBy(*[F.col(c).asc_nulls_last() for c in MAPPING_FIELDS])
        .take(1)
    )
    if not rows:
        raise MappingNotFound(f"no mapping for source table {source_table!r}")
    return rows[0]


def mapping_resolution(config: DataFrame) -> DataFrame:
    """For every mapped source table name, the mapping a run would use and how many rows it had.

    The first match (ascending on all five fields, NULLs last) is the minimum
    of a struct ordered the same way, so the choice is one aggregation with
    partial results per task, however many rows one name has.
    """
    order = F.struct(
        *[e for c in MAPPING_FIELDS for e in (F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c))]
    )
    chosen = config.groupBy("source_table").agg(
        F.min(order).alias("_m"), F.count(F.lit(1)).alias("mapping_rows")
    )
    return chosen.select(*[F.col(f"_m.{c}").alias(c) for c in MAPPING_FIELDS], "mapping_rows")


def derive_names(config: DataFrame, stage_root: str) -> DataFrame:
    """Export file name, stage prefix, log table and three-part target name of each mapping."""
    root = stage_root.rstrip("/")
    st, sd = F.col("source_table"), F.col("source_database")
    return config.select(
        st.alias("source_table"),
        sd.alias("source_database"),
        F.concat(st, F.lit("_export")).alias("export_name"),
        F.concat(F.lit(root + "/"), st, F.lit("_export/")).alias("stage_prefix"),
        F.concat(sd, F.lit(".LOG_"), st).alias("log_table"),
        F.concat(F.col("target_database"), F.lit("."), F.col("target_schema"), F.lit("."), F.col("target_table")).alias(
            "target_name"
        ),
    )


def mapping_duplicates(config: DataFrame) -> DataFrame:
    """Source tables mapped by two or more rows, with their number of distinct targets.

    The per-target pre-aggregation keeps a heavily repeated mapping from
    landing in one task; a NULL target part counts as a value of its own.
    """
    keyed = config.select(
        clean_key("source_database").alias("source_database"),
        clean_key("source_table").alias("source_table"),
        "target_database",
        "target_schema",
        "target_table",
    )
    per_target = keyed.groupBy("source_database", "source_table", "target_database", "target_schema", "target_table").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_target.groupBy("source_database", "source_table")
        .agg(F.sum("_n").alias("mapping_rows"), F.count(F.lit(1)).alias("distinct_targets"))
        .filter(F.col("mapping_rows") >= 2)
    )


def mapping_missing_catalog(config: DataFrame, columns: DataFrame) -> DataFrame:
    """Distinct mapped (database, table) pairs with no catalog rows (leading blanks count)."""
    mapped = config.select("source_database", "source_table").distinct()
    cat = columns.select(name_key("database_name").alias("_db"), name_key("table_name").alias("_tbl")).distinct()
    return mapped.join(
        cat,
        (name_key("source_database") == F.col("_db")) & (name_key("source_table") == F.col("_tbl")),
        "left_anti",
    )


def unmapped_catalog_tables(columns: DataFrame, config: DataFrame) -> DataFrame:
    """Catalog tables and views that no mapping names, with their column counts."""
    tables = columns.groupBy(
        clean_key("database_name").alias("database_name"), clean_key("table_name").alias("table_name")
    ).agg(F.count(F.lit(1)).alias("column_count"))
    mapped = config.select(
        clean_key("source_database").alias("database_name"), clean_key("source_table").alias("table_name")
    ).distinct()
    return tables.join(mapped, ["database_name", "table_name"], "left_anti")


def target_name_collisions(config: DataFrame) -> DataFrame:
    """Target names that two or more distinct sources map to."""
    parts = [clean_key(c) for c in ("target_database", "target_schema", "target_table")]
    keyed = config.filter(
        F.col("target_database").isNotNull() & F.col("target_schema").isNotNull() & F.col("target_table").isNotNull()
    ).select(
        F.concat_ws(".", *parts).alias("target_name"),
        clean_key("source_database").alias("_sdb"),
        clean_key("source_table").alias("_stbl"),
    )
    return (
        keyed.filter(F.col("_sdb").isNotNull() & F.col("_stbl").isNotNull())
        .select("target_name", "_sdb", "_stbl")
        .distinct()
        .groupBy("target_name")
        .agg(F.count(F.lit(1)).alias("source_count"))
        .filter(F.col("source_count") >= 2)
    )
