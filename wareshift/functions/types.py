"""Decoding of the source catalog's type, index and character-set codes.

The source catalog stores each column's type as a two-character code plus
three numeric parameters: ``L`` (column length), ``p`` (total digits) and
``s`` (fractional digits). Codes are compared without trailing blanks, so
``N`` and ``'N '`` are the same code. Everything here is a plain Spark
expression, so decoding a catalog of any size stays inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source type text per type code. {L} is the column length, {p} the total
# digits and {s} the fractional digits, each printed as a plain integer.
# UT, N, A1 and AN are built separately (see source_type_text).
SOURCE_TYPE_TEXT = {
    "BF": "BYTE({L})",
    "BV": "VARBYTE({L})",
    "CF": "CHAR({L})",
    "CV": "VARCHAR({L})",
    "D": "DECIMAL({p},{s})",
    "DA": "INTDATE",
    "F": "FLOAT",
    "I1": "BYTEINT",
    "I2": "SMALLINT",
    "I8": "BIGINT",
    "I": "INTEGER",
    "AT": "TIME({s})",
    "TS": "TIMESTAMP({s})",
    "TZ": "TIME({s}) WITH TIME ZONE",
    "SZ": "TIMESTAMP({s}) WITH TIME ZONE",
    "YR": "INTERVAL YEAR({p})",
    "YM": "INTERVAL YEAR({p}) TO MONTH",
    "MO": "INTERVAL MONTH({p})",
    "DY": "INTERVAL DAY({p})",
    "DH": "INTERVAL DAY({p}) TO HOUR",
    "DM": "INTERVAL DAY({p}) TO MINUTE",
    "DS": "INTERVAL DAY({p}) TO SECOND({s})",
    "HR": "INTERVAL HOUR({p})",
    "HM": "INTERVAL HOUR({p}) TO MINUTE",
    "HS": "INTERVAL HOUR({p}) TO SECOND({s})",
    "MI": "INTERVAL MINUTE({p})",
    "MS": "INTERVAL MINUTE({p}) TO SECOND({s})",
    "SC": "INTERVAL SECOND({p},{s})",
    "BO": "BLOB({L})",
    "CO": "CLOB({L})",
    "PD": "PERIOD(DATE)",
    "PM": "PERIOD(TIMESTAMP({s}) WITH TIME ZONE)",
    "PS": "PERIOD(TIMESTAMP({s}))",
    "PT": "PERIOD(TIME({s}))",
    "PZ": "PERIOD(TIME({s}) WITH TIME ZONE)",
    "++": "TD_ANYTYPE",
    "JN": "JSON({L})",
    "VA": "TD_VALIST",
    "XM": "XML",
}

# Codes whose text is a user-defined type name (UT as is, A1 and AN with the
# UDT library prefix), and the prefix itself.
UDT_CODES = ("UT", "A1", "AN")
UDT_LIBRARY_PREFIX = "SYSUDTLIB."
UNKNOWN_PREFIX = "<Unknown> "

# NUMBER prints this value of p or s as "unconstrained".
UNCONSTRAINED = -128

# All 43 known codes.
KNOWN_CODES = tuple(SOURCE_TYPE_TEXT) + UDT_CODES + ("N",)

# Spark SQL type per type code; {L}, {p}, {s} as above. Codes that no
# built-in Spark type carries (++, VA) are absent. N is built separately.
SPARK_TYPE = {
    "BF": "binary",
    "BV": "binary",
    "CF": "char({L})",
    "CV": "varchar({L})",
    "D": "decimal({p},{s})",
    "DA": "date",
    "F": "double",
    "I1": "tinyint",
    "I2": "smallint",
    "I8": "bigint",
    "I": "int",
    "AT": "string",
    "TS": "timestamp_ntz",
    "TZ": "string",
    "SZ": "timestamp",
    "YR": "interval year",
    "YM": "interval year to month",
    "MO": "interval month",
    "DY": "interval day",
    "DH": "interval day to hour",
    "DM": "interval day to minute",
    "DS": "interval day to second",
    "HR": "interval hour",
    "HM": "interval hour to minute",
    "HS": "interval hour to second",
    "MI": "interval minute",
    "MS": "interval minute to second",
    "SC": "interval second",
    "BO": "binary",
    "CO": "string",
    "PD": "struct<begin:date,end:date>",
    "PM": "struct<begin:timestamp,end:timestamp>",
    "PS": "struct<begin:timestamp_ntz,end:timestamp_ntz>",
    "PT": "struct<begin:string,end:string>",
    "PZ": "struct<begin:string,end:string>",
    "UT": "string",
    "A1": "string",
    "AN": "string",
    "JN": "string",
    "XM": "string",
}

# Codes that need a caller-supplied type before a column can migrate.
OVERRIDE_CODES = ("++", "VA")

# Largest decimal precision Spark carries; NUMBER(*) takes it, and an
# unconstrained NUMBER(*) with unconstrained scale becomes decimal(38,18).
MAX_PRECISION = 38
UNCONSTRAINED_NUMBER_SCALE = 18

# Index kind labels by one-character index type, kept exactly as the source
# catalog spells them (leading blank, truncations and typos included).
INDEX_KIND_LABEL = {
    "P": "Nonpartitioned primary index",
    "Q": "Partitioned primary index",
    "S": "Secondary index",
    "J": "n index",
    "N": "Hash index",
    "K": "Primary key",
    "U": "Unique constraint",
    "V": "Value-ordered secondary index",
    "H": "Hash-ordered ALL covering secondary index",
    "O": "Valued-ordered ALL covering secondary index",
    "I": "dering column of a composite secondary index",
    "G": "Geospatial non-unique secondary index.",
    "M": "Multi column statistics",
    "D": "Derived column partition statistics",
    "1": "field1 column of a join or hash index",
    "2": " field2 column of a join or hash index",
}

# Primary index kinds (nonpartitioned and partitioned).
PRIMARY_INDEX_CODES = ("P", "Q")

# Character codes that carry a character set, and the set names by char_type.
CHARACTER_CODES = ("CV", "CF", "CO")
CHARSET_NAME = {1: "LATIN", 2: "UNICODE", 3: "KANJISJIS", 4: "GRAPHIC", 5: "KANJI1"}
CHARSET_PREFIX = " CHARACTER SET "

_PLACEHOLDER = re.compile(r"\{([Lps])\}")


def type_code(c: Column | str = "column_type") -> Column:
    """The type code without trailing blanks."""
    return F.rtrim(F.col(c) if isinstance(c, str) else c)


def _params() -> dict[str, Column]:
    return {
        "L": F.col("column_length").cast("string"),
        "p": F.col("decimal_total_digits").cast("string"),
        "s": F.col("decimal_fractional_digits").cast("string"),
    }


def _render(template: str, params: dict[str, Column]) -> Column:
    """Template text with placeholders replaced; NULL if a placed value is NULL."""
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        parts.append(params[m.group(1)])
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def source_type_text(code: Column | None = None) -> Column:
    """Source type text for each catalog row (NULL for a NULL code or printed value).

    Expects the catalog columns ``column_type``, ``column_length``,
    ``decimal_total_digits``, ``decimal_fractional_digits`` and
    ``column_udt_name``.
    """
    code = type_code() if code is None else code
    params = _params()
    p, s = F.col("decimal_total_digits"), F.col("decimal_fractional_digits")
    udt = F.col("column_udt_name")
    unknown = F.concat(F.lit(UNKNOWN_PREFIX), code)
    number = F.concat(
        F.lit("NUMBER("),
        F.when(p == UNCONSTRAINED, F.lit("*")).otherwise(p.cast("string")),
        F.when(s.isin(0, UNCONSTRAINED), F.lit("")).otherwise(F.concat(F.lit(","), s.cast("string"))),
        F.lit(")"),
    )
    expr = None
    for c, template in SOURCE_TYPE_TEXT.items():
        branch = _render(template, params)
        expr = F.when(code == c, branch) if expr is None else expr.when(code == c, branch)
    expr = (
        expr.when(code == "N", number)
        .when(code == "UT", F.coalesce(udt, unknown))
        .when(code.isin("A1", "AN"), F.coalesce(F.concat(F.lit(UDT_LIBRARY_PREFIX), udt), unknown))
        .otherwise(unknown)
    )
    return expr


def _number_precision() -> Column:
    p = F.col("decimal_total_digits")
    s = F.col("decimal_fractional_digits")
    return (
        F.when((p == UNCONSTRAINED) & (s == UNCONSTRAINED), F.lit(MAX_PRECISION))
        .when(p == UNCONSTRAINED, F.lit(MAX_PRECISION))
        .otherwise(p)
    )


def _number_scale() -> Column:
    p = F.col("decimal_total_digits")
    s = F.col("decimal_fractional_digits")
    return (
        F.when((p == UNCONSTRAINED) & (s == UNCONSTRAINED), F.lit(UNCONSTRAINED_NUMBER_SCALE))
        .when(s == UNCONSTRAINED, F.lit(0))
        .otherwise(s)
    )


def _valid_decimal(precision: Column, scale: Column) -> Column:
    return (
        precision.isNotNull()
        & scale.isNotNull()
        & (precision >= 1)
        & (precision <= MAX_PRECISION)
        & (scale >= 0)
        & (scale <= precision)
    )


def params_valid(code: Column | None = None) -> Column:
    """True when every parameter the code's Spark type needs is present and sane."""
    code = type_code() if code is None else code
    length = F.col("column_length")
    p, s = F.col("decimal_total_digits"), F.col("decimal_fractional_digits")
    return (
        F.when(code.isin("CF", "CV"), length.isNotNull() & (length >= 1))
        .when(code == "D", _valid_decimal(p, s))
        .when(code == "N", _valid_decimal(_number_precision(), _number_scale()))
        .otherwise(F.lit(True))
    )


def spark_type_sql(code: Column | None = None) -> Column:
    """Spark SQL type carrying each catalog column, or NULL when none can without an override."""
    code = type_code() if code is None else code
    params = _params()
    expr = None
    for c, template in SPARK_TYPE.items():
        branch = _render(template, params)
        expr = F.when(code == c, branch) if expr is None else expr.when(code == c, branch)
    number = F.concat(
        F.lit("decimal("), _number_precision().cast("string"), F.lit(","), _number_scale().cast("string"), F.lit(")")
    )
    expr = expr.when(code == "N", number)
    return F.when(params_valid(code), expr)


def unsupported_reason(code: Column | None = None) -> Column:
    """Why a column has no Spark type: no_type, needs_override, unknown_code or bad_parameters."""
    code = type_code() if code is None else code
    return (
        F.when(code.isNull(), F.lit("no_type"))
        .when(code.isin(*OVERRIDE_CODES), F.lit("needs_override"))
        .when(~code.isin(*KNOWN_CODES), F.lit("unknown_code"))
        .when(spark_type_sql(code).isNull(), F.lit("bad_parameters"))
    )


def index_label(index_type: Column | str = "index_type") -> Column:
    """Label of an index kind; NULL for unknown kinds. Case-sensitive, trailing blanks ignored."""
    c = F.col(index_type) if isinstance(index_type, str) else index_type
    mapping = F.create_map(*[F.lit(x) for kv in INDEX_KIND_LABEL.items() for x in kv])
    return F.try_element_at(mapping, F.rtrim(c))


def charset_clause(code: Column | None = None, char_type: Column | str = "char_type") -> Column:
    """`` CHARACTER SET <name>`` for character columns with a known char_type, else ''."""
    code = type_code() if code is None else code
    ct = F.col(char_type) if isinstance(char_type, str) else char_type
    names = F.create_map(*[F.lit(x) for kv in CHARSET_NAME.items() for x in kv])
    name = F.try_element_at(names, ct)
    return F.when(code.isin(*CHARACTER_CODES) & name.isNotNull(), F.concat(F.lit(CHARSET_PREFIX), name)).otherwise(
        F.lit("")
    )
