"""Operators over the source's data dictionary (column and index catalogs).

A *table* in the catalog is its database and table names compared ignoring
case and trailing blanks (``name_key``). Every operator handles the whole
catalog in one plan; per-table groups are bounded by the source's column
limit per table, so windows and ordered aggregates over a table stay small
however large the catalog grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareshift.functions.names import clean_key, name_key
from wareshift.functions.types import (
    CHARACTER_CODES,
    PRIMARY_INDEX_CODES,
    charset_clause,
    index_label,
    source_type_text,
    type_code,
)

CATALOG_COLUMNS = [
    "database_name",
    "table_name",
    "column_name",
    "column_id",
    "column_type",
    "column_length",
    "column_format",
    "decimal_total_digits",
    "decimal_fractional_digits",
    "column_udt_name",
    "char_type",
    "partitioning_column",
]

INDEX_COLUMNS = ["database_name", "table_name", "column_name", "index_type", "index_number", "column_position"]

def text_field(c: Column | str) -> Column:
    """A value as trimmed text, NULL as ''."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.trim(c.cast("string")), F.lit(""))


def catalog_filter(columns: DataFrame, database: str, table: str) -> DataFrame:
    """Catalog rows of one table, names matched ignoring case and trailing blanks."""
    return columns.filter(
        (name_key("database_name") == name_key(F.lit(database))) & (name_key("table_name") == name_key(F.lit(table)))
    )


def column_ordinal(columns: DataFrame) -> DataFrame:
    """Each column's position from 1 within its table in column_id order, gaps closed."""
    w = Window.partitionBy(name_key("database_name"), name_key("table_name")).orderBy("column_id", "column_name")
    return columns.select(
        "database_name",
        "table_name",
        "column_name",
        "column_id",
        F.row_number().over(w).cast("int").alias("ordinal"),
    )


def decode_column_type(columns: DataFrame) -> DataFrame:
    """Source type text of each catalog column."""
    return columns.select(
        "database_name", "table_name", "column_name", "column_type", source_type_text().alias("type_text")
    )


def decode_index_type(indices: DataFrame) -> DataFrame:
    """Each index row with the label of its index kind."""
    return indices.select(*INDEX_COLUMNS, index_label().alias("index_label"))


def decode_charset(columns: DataFrame) -> DataFrame:
    """Character-set clause of each catalog column ('' for non-character columns)."""
    return columns.select(
        "database_name", "table_name", "column_name", "column_type", "char_type", charset_clause().alias("charset_clause")
    )


def normalize_text(columns: DataFrame) -> DataFrame:
    """Every catalog field as trimmed text, NULL as ''."""
    return columns.select(*[text_field(c).alias(c) for c in CATALOG_COLUMNS])


def catalog_index_join(columns: DataFrame, indices: DataFrame) -> DataFrame:
    """Catalog columns left-joined to the index rows naming them (one row per pair)."""
    c = columns.select(
        "database_name",
        "table_name",
        "column_name",
        "column_id",
        "column_type",
        "partitioning_column",
        name_key("database_name").alias("_db"),
        name_key("table_name").alias("_tbl"),
        name_key("column_name").alias("_col"),
    )
    i = indices.filter(F.col("column_name").isNotNull()).select(
        name_key("database_name").alias("_idb"),
        name_key("table_name").alias("_itbl"),
        name_key("column_name").alias("_icol"),
        "index_type",
        "index_number",
        "column_position",
    )
    joined = c.join(
        i, (F.col("_db") == F.col("_idb")) & (F.col("_tbl") == F.col("_itbl")) & (F.col("_col") == F.col("_icol")), "left"
    )
    return joined.select(
        "database_name",
        "table_name",
        "column_name",
        "column_id",
        "column_type",
        "partitioning_column",
        "index_type",
        "index_number",
        "column_position",
    )


def index_fanout(columns: DataFrame, indices: DataFrame) -> DataFrame:
    """Catalog columns matched by two or more index rows."""
    pairs = catalog_index_join(columns, indices).filter(F.col("index_type").isNotNull())
    return (
        pairs.groupBy("database_name", "table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("index_rows"))
        .filter(F.col("index_rows") >= 2)
    )


def describe_columns(columns: DataFrame) -> DataFrame:
    """Seven-string descriptor of every catalog column: the migration's view of a table."""
    w = Window.partitionBy(name_key("database_name"), name_key("table_name")).orderBy("column_id", "column_name")
    return columns.select(
        text_field("database_name").alias("database_name"),
        text_field("table_name").alias("table_name"),
        F.row_number().over(w).cast("string").alias("ordinal"),
        text_field("column_name").alias("column_name"),
        text_field(source_type_text()).alias("data_type"),
        text_field("column_length").alias("column_length"),
        text_field("column_format").alias("column_format"),
    )


def describe_table(columns: DataFrame, database: str, table: str) -> DataFrame:
    """Descriptor rows of one table (no rows when the catalog lacks it)."""
    return describe_columns(catalog_filter(columns, database, table))


def primary_index_columns(indices: DataFrame) -> DataFrame:
    """Each table's primary index columns, comma-joined in column_position order."""
    pi = indices.filter(type_code("index_type").isin(*PRIMARY_INDEX_CODES) & F.col("column_name").isNotNull())
    return pi.groupBy("database_name", "table_name", type_code("index_type").alias("index_type")).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("column_position", F.trim("column_name").alias("name")))),
                lambda x: x["name"],
            ),
            ",",
        ).alias("pi_columns")
    )


def tables_without_primary_index(columns: DataFrame, indices: DataFrame) -> DataFrame:
    """Base tables (some non-null type code) with no primary index row."""
    tables = (
        columns.groupBy(name_key("database_name").alias("_db"), name_key("table_name").alias("_tbl"))
        .agg(
            F.min(F.trim("database_name")).alias("database_name"),
            F.min(F.trim("table_name")).alias("table_name"),
            F.max(F.col("column_type").isNotNull()).alias("_has_type"),
        )
        .filter("_has_type")
    )
    pi = indices.filter(type_code("index_type").isin(*PRIMARY_INDEX_CODES)).select(
        name_key("database_name").alias("_db"), name_key("table_name").alias("_tbl")
    )
    return tables.join(pi, ["_db", "_tbl"], "left_anti").select("database_name", "table_name")


def charset_profile(columns: DataFrame) -> DataFrame:
    """Character columns counted per declared character set."""
    chars = columns.filter(type_code().isin(*CHARACTER_CODES))
    return chars.groupBy(F.ltrim(charset_clause()).alias("charset")).agg(F.count(F.lit(1)).alias("column_count"))


def catalog_type_profile(columns: DataFrame) -> DataFrame:
    """Columns and distinct tables per database and type code.

    Counting per (database, code, table) first and then per (database, code)
    gives both counts from one two-stage aggregation, with no distinct
    aggregate that would send a hot code's tables to a single task.
    """
    per_table = columns.groupBy(
        clean_key("database_name").alias("database_name"),
        type_code().alias("type_code"),
        name_key("table_name").alias("_tbl"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_table.groupBy("database_name", "type_code").agg(
        F.sum("_n").alias("column_count"), F.count(F.lit(1)).alias("table_count")
    )


def partitioning_column(columns: DataFrame, database: str, table: str) -> str:
    """The column that the catalog marks as a table's partitioning column (the first by column id if several)."""
    marked = catalog_filter(columns, database, table).where(F.upper(F.trim("partitioning_column")) == "Y").orderBy("column_id", "column_name")
    found = marked.select(F.trim("column_name").alias("name")).take(1)
    if not found:
        raise LookupError(f"{database}.{table} has no partitioning column")
    return found[0]["name"]
