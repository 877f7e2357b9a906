"""Schemas derived from the catalog: Spark types, export and target DDL, binding rows.

Catalog-wide operators (``spark_type_mapping``, ``spark_ddl_per_table``,
``export_schema``, ``target_ddl``) stay distributed. Binding one table's rows
needs that table's column list on the driver (``resolve_table``); it is
metadata, bounded by the source's column limit per table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareshift.functions.names import name_key
from wareshift.functions.types import (
    CHARACTER_CODES,
    UDT_CODES,
    spark_type_sql,
    source_type_text,
    type_code,
    unsupported_reason,
)
from wareshift.operators.catalog import catalog_filter, text_field

EXPORT_DATE_TYPE = "varchar(10)"
SOURCE_DATE_TYPE_TEXT = "INTDATE"


class CatalogTableNotFound(LookupError):
    """The catalog has no columns for the requested table."""


class UnsupportedColumns(ValueError):
    """Some columns have no Spark type and no override."""


def spark_type_mapping(columns: DataFrame) -> DataFrame:
    """The Spark SQL type carrying each catalog column (NULL when an override is needed)."""
    return columns.select(
        "database_name", "table_name", "column_name", "column_type", spark_type_sql().alias("spark_type")
    )


def unsupported_columns(columns: DataFrame) -> DataFrame:
    """Catalog columns no built-in Spark type carries, with the reason."""
    return columns.select(
        "database_name", "table_name", "column_name", "column_type", unsupported_reason().alias("reason")
    ).filter(F.col("reason").isNotNull())


def _ordered_join(entry: Column, sep: str) -> Column:
    """Per-table entries joined in column_id order (ties by column name)."""
    return F.array_join(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("column_id"), F.col("column_name"), entry.alias("e")))),
            lambda x: x["e"],
        ),
        sep,
    )


def _table_group(columns: DataFrame):
    return columns.groupBy(name_key("database_name").alias("_db"), name_key("table_name").alias("_tbl"))


def spark_ddl_per_table(columns: DataFrame) -> DataFrame:
    """Each catalog table's Spark column list, NULL while any column needs an override."""
    typed = columns.withColumn("_st", spark_type_sql())
    agg = _table_group(typed).agg(
        F.min(F.trim("database_name")).alias("database_name"),
        F.min(F.trim("table_name")).alias("table_name"),
        F.count(F.lit(1)).alias("column_count"),
        F.sum(F.col("_st").isNull().cast("long")).alias("unsupported_count"),
        _ordered_join(F.concat(F.trim("column_name"), F.lit(" "), F.col("_st")), ", ").alias("_ddl"),
    )
    return agg.select(
        "database_name",
        "table_name",
        "column_count",
        "unsupported_count",
        F.when(F.col("unsupported_count") == 0, F.col("_ddl")).alias("spark_ddl"),
    )


def export_schema(columns: DataFrame) -> DataFrame:
    """Each table's export column list: ``name type`` entries, dates as varchar(10)."""
    text = text_field(source_type_text())
    export_type = F.when(text == SOURCE_DATE_TYPE_TEXT, F.lit(EXPORT_DATE_TYPE)).otherwise(text)
    agg = _table_group(columns).agg(
        F.min(F.trim("database_name")).alias("database_name"),
        F.min(F.trim("table_name")).alias("table_name"),
        _ordered_join(F.concat(text_field("column_name"), F.lit(" "), export_type), ",").alias("schema_text"),
    )
    return agg.select("database_name", "table_name", "schema_text")


def target_ddl(config: DataFrame, columns: DataFrame) -> DataFrame:
    """``create or replace table`` text for every mapping whose source is in the catalog.

    Column types are the source's type text, unchanged, as the target
    warehouse would be handed them.
    """
    entries = _table_group(columns).agg(
        _ordered_join(F.concat(text_field("column_name"), F.lit(" "), text_field(source_type_text())), ",").alias(
            "_cols"
        )
    )
    mapped = config.select(
        "*", name_key("source_database").alias("_db"), name_key("source_table").alias("_tbl")
    )
    joined = mapped.join(entries, ["_db", "_tbl"], "inner")
    ddl = F.concat(
        F.lit("create or replace table "),
        F.col("target_database"),
        F.lit("."),
        F.col("target_schema"),
        F.lit("."),
        F.col("target_table"),
        F.lit(" ("),
        F.col("_cols"),
        F.lit(" );"),
    )
    return joined.select("source_table", "source_database", ddl.alias("ddl"))


def _type_key(c: str) -> Column:
    """A type's text without regard to case, blanks and the two names of int."""
    return F.regexp_replace(F.regexp_replace(F.lower(c), r"\s+", ""), r"\binteger\b", "int")


def target_drift(config: DataFrame, columns: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Mapped targets whose columns differ from what their source's catalog implies, one row per source and target.

    Counts the columns that only one side has and those of another type, and
    tells whether the shared ones stand in another order. Columns that need a
    type override fit any type. Sources or targets without columns are left out.
    """
    source, target = ["source_database", "source_table"], ["target_database", "target_schema", "target_table"]
    pairs = config.select(name_key("source_database").alias("source_database"), name_key("source_table").alias("source_table"), *target).distinct()
    free = type_code().isin(*UDT_CODES)
    wanted = columns.select(
        name_key("database_name").alias("source_database"),
        name_key("table_name").alias("source_table"),
        name_key("column_name").alias("name"),
        F.struct("column_id", "column_name", F.when(~F.coalesce(free, F.lit(False)), spark_type_sql()).alias("type")).alias("s"),
    )
    wanted = wanted.groupBy(*source, "name").agg(F.min("s").alias("s"))
    present = target_columns.select(*target, name_key("column_name").alias("name"), F.struct("column_position", "column_name", F.col("data_type").alias("type")).alias("t"))
    present = present.groupBy(*target, "name").agg(F.min("t").alias("t"))
    known = pairs.join(wanted.select(*source).distinct(), source, "left_semi").join(present.select(*target).distinct(), target, "left_semi")
    both = known.join(wanted, source).join(known.join(present, target), [*source, *target, "name"], "full")
    shared = F.col("s").isNotNull() & F.col("t").isNotNull()
    count = lambda condition: F.count(F.when(condition, 1))
    # A table's columns are few, so those of one pair are ordered together.
    places = F.transform(F.array_sort(F.collect_list(F.when(shared, F.struct("s.column_id", F.col("s.column_name").alias("n"), "t.column_position")))), lambda x: x["column_position"])
    drift = both.groupBy(*source, *target).agg(
        count(F.col("t").isNull()).alias("missing_columns"),
        count(F.col("s").isNull()).alias("extra_columns"),
        count(shared & (_type_key("s.type") != _type_key("t.type"))).alias("retyped_columns"),
        (places != F.array_sort(places)).alias("reordered"),
    )
    return drift.where("missing_columns + extra_columns + retyped_columns > 0 or reordered")


# --- one table, on the driver -------------------------------------------------


def parse_type(sql_type: str) -> T.DataType:
    """A Spark SQL type string as a DataType."""
    return T._parse_datatype_string(sql_type)


def frame_type(dt: T.DataType) -> T.DataType:
    """DataFrame type of a table type: CHAR and VARCHAR are strings in a DataFrame."""
    if isinstance(dt, (T.CharType, T.VarcharType)):
        return T.StringType()
    return dt


@dataclass(frozen=True)
class ColumnSpec:
    ordinal: int
    name: str
    code: str | None
    type_text: str
    table_type: str | None
    length: int | None
    reason: str | None

    @property
    def frame_type(self) -> T.DataType:
        return frame_type(parse_type(self.table_type))


@dataclass(frozen=True)
class TableSpec:
    """One source table's columns in order, with their Spark types."""

    database: str
    table: str
    columns: tuple[ColumnSpec, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def struct(self) -> T.StructType:
        """The DataFrame schema rows are bound to."""
        return T.StructType([T.StructField(c.name, c.frame_type, True) for c in self.columns])

    def ddl(self) -> str:
        """Column list for CREATE TABLE, keeping CHAR(n) and VARCHAR(n) limits."""
        return ", ".join(f"`{c.name}` {c.table_type}" for c in self.columns)


def resolve_table(
    columns: DataFrame,
    database: str,
    table: str,
    overrides: dict[str, str] | None = None,
    source_types: list[T.DataType] | None = None,
) -> TableSpec:
    """Collect one table's column list from the catalog and give every column a Spark type.

    ``overrides`` maps column names (any case) to Spark SQL types, for
    user-defined and other codes the catalog cannot describe fully. Raises
    ``CatalogTableNotFound`` for an absent table and ``UnsupportedColumns``
    when a column has neither a Spark type nor an override.

    ``source_types`` (the source's column types, by position) lets columns
    of user-defined types (UT, A1, AN) keep the structure the source reports
    for them, such as an array, when no override is given.
    """
    over = {k.strip().upper(): v for k, v in (overrides or {}).items()}
    w = Window.partitionBy(name_key("database_name"), name_key("table_name")).orderBy("column_id", "column_name")
    rows = (
        catalog_filter(columns, database, table)
        .select(
            F.row_number().over(w).alias("ordinal"),
            text_field("column_name").alias("column_name"),
            type_code().alias("_code"),
            text_field(source_type_text()).alias("data_type"),
            spark_type_sql().alias("_st"),
            unsupported_reason().alias("_reason"),
            F.col("column_length").alias("_len"),
        )
        .collect()
    )
    if not rows:
        raise CatalogTableNotFound(f"catalog has no columns for {database}.{table}")
    specs = []
    for r in sorted(rows, key=lambda r: int(r["ordinal"])):
        table_type = over.get(r["column_name"].upper(), r["_st"])
        pos = int(r["ordinal"]) - 1
        if (
            r["column_name"].upper() not in over
            and r["_code"] in UDT_CODES
            and source_types is not None
            and pos < len(source_types)
            and isinstance(source_types[pos], (T.ArrayType, T.StructType, T.MapType))
        ):
            table_type = source_types[pos].simpleString()
        specs.append(
            ColumnSpec(
                ordinal=int(r["ordinal"]),
                name=r["column_name"],
                code=r["_code"],
                type_text=r["data_type"],
                table_type=table_type,
                length=r["_len"],
                reason=None if table_type else r["_reason"],
            )
        )
    missing = [f"{c.name} ({c.code}: {c.reason})" for c in specs if c.table_type is None]
    if missing:
        raise UnsupportedColumns(f"{database}.{table}: no Spark type for " + ", ".join(missing))
    return TableSpec(database=database, table=table, columns=tuple(specs))


def apply_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Bind rows by position to the catalog's names and types.

    Fails when the column counts differ. A column whose source type differs
    from its catalog type is cast, and any value the cast would change or
    drop fails the job instead of being silently altered, as does a text
    longer than declared (an insert would cut its trailing blanks). A text
    shorter than its ``CHAR(n)`` is passed on as it is: such columns hold their
    values padded with blanks, in the source as in the target, which returns
    it padded.
    """
    if len(df.columns) != len(spec.columns):
        raise ValueError(
            f"{spec.database}.{spec.table}: source has {len(df.columns)} columns, catalog has {len(spec.columns)}"
        )
    out = []
    for field, col_spec in zip(df.schema.fields, spec.columns):
        src = F.col(f"`{field.name}`")
        target = col_spec.frame_type
        declared = re.fullmatch(r"(?:var)?char\((\d+)\)", (col_spec.table_type or "").lower())
        if declared and isinstance(field.dataType, T.StringType):
            too_long = F.raise_error(F.lit(f"value of {field.name} is longer than {col_spec.table_type}"))
            out.append(F.when(F.length(src) > int(declared[1]), too_long).otherwise(src).alias(col_spec.name))
            continue
        if field.dataType == target:
            out.append(src.alias(col_spec.name))
            continue
        cast = src.try_cast(target)
        lossless = src.isNull() | (cast.isNotNull() & (cast.try_cast(field.dataType) == src))
        out.append(
            F.when(
                lossless, cast
            ).otherwise(F.raise_error(F.lit(f"value of {field.name} does not fit {col_spec.table_type}")))
            .alias(col_spec.name)
        )
    return df.select(*out)


def dates_to_text(df: DataFrame) -> DataFrame:
    """Top-level date columns as yyyy-MM-dd text; every other column unchanged."""
    return df.select(
        *[
            F.date_format(F.col(f"`{f.name}`"), "yyyy-MM-dd").alias(f.name)
            if isinstance(f.dataType, T.DateType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def character_columns(columns: DataFrame, database: str, table: str) -> list[tuple[str, int | None]]:
    """(trimmed name, declared length) of a table's CF, CV and CO columns, in column_id order."""
    rows = (
        catalog_filter(columns, database, table)
        .filter(type_code().isin(*CHARACTER_CODES))
        .select(F.trim("column_name").alias("name"), "column_length", "column_id")
        .orderBy("column_id", "name")
        .collect()
    )
    return [(r["name"], r["column_length"]) for r in rows]
