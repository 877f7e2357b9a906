"""Type, index and character-set decoding, one case per code plus edge cases."""

from __future__ import annotations

import pytest

from wareshift.functions.types import charset_clause, index_label, source_type_text, spark_type_sql, unsupported_reason

CATALOG_DDL = (
    "column_type string, column_length int, decimal_total_digits int, decimal_fractional_digits int, "
    "column_udt_name string, char_type int"
)

# (code, L, p, s, udt, type text, spark type)
TYPE_CASES = [
    ("BF", 16, None, None, None, "BYTE(16)", "binary"),
    ("BV", 16, None, None, None, "VARBYTE(16)", "binary"),
    ("CF", 4, None, None, None, "CHAR(4)", "char(4)"),
    ("CV", 64000, None, None, None, "VARCHAR(64000)", "varchar(64000)"),
    ("D ", 8, 18, 2, None, "DECIMAL(18,2)", "decimal(18,2)"),
    ("D", 8, 18, 0, None, "DECIMAL(18,0)", "decimal(18,0)"),
    ("DA", 4, None, None, None, "INTDATE", "date"),
    ("F ", 8, None, None, None, "FLOAT", "double"),
    ("I1", 1, None, None, None, "BYTEINT", "tinyint"),
    ("I2", 2, None, None, None, "SMALLINT", "smallint"),
    ("I8", 8, None, None, None, "BIGINT", "bigint"),
    ("I ", 4, None, None, None, "INTEGER", "int"),
    ("AT", 8, None, 0, None, "TIME(0)", "string"),
    ("TS", 26, None, 6, None, "TIMESTAMP(6)", "timestamp_ntz"),
    ("TZ", 14, None, 3, None, "TIME(3) WITH TIME ZONE", "string"),
    ("SZ", 32, None, 6, None, "TIMESTAMP(6) WITH TIME ZONE", "timestamp"),
    ("YR", 2, 4, None, None, "INTERVAL YEAR(4)", "interval year"),
    ("YM", 4, 2, None, None, "INTERVAL YEAR(2) TO MONTH", "interval year to month"),
    ("MO", 2, 3, None, None, "INTERVAL MONTH(3)", "interval month"),
    ("DY", 2, 2, None, None, "INTERVAL DAY(2)", "interval day"),
    ("DH", 4, 2, None, None, "INTERVAL DAY(2) TO HOUR", "interval day to hour"),
    ("DM", 8, 2, None, None, "INTERVAL DAY(2) TO MINUTE", "interval day to minute"),
    ("DS", 8, 4, 6, None, "INTERVAL DAY(4) TO SECOND(6)", "interval day to second"),
    ("HR", 2, 2, None, None, "INTERVAL HOUR(2)", "interval hour"),
    ("HM", 4, 2, None, None, "INTERVAL HOUR(2) TO MINUTE", "interval hour to minute"),
    ("HS", 8, 2, 6, None, "INTERVAL HOUR(2) TO SECOND(6)", "interval hour to second"),
    ("MI", 2, 2, None, None, "INTERVAL MINUTE(2)", "interval minute"),
    ("MS", 8, 2, 6, None, "INTERVAL MINUTE(2) TO SECOND(6)", "interval minute to second"),
    ("SC", 8, 2, 6, None, "INTERVAL SECOND(2,6)", "interval second"),
    ("BO", 2097088000, None, None, None, "BLOB(2097088000)", "binary"),
    ("CO", 2097088000, None, None, None, "CLOB(2097088000)", "string"),
    ("PD", 8, None, None, None, "PERIOD(DATE)", "struct<begin:date,end:date>"),
    ("PM", 24, None, 6, None, "PERIOD(TIMESTAMP(6) WITH TIME ZONE)", "struct<begin:timestamp,end:timestamp>"),
    ("PS", 20, None, 6, None, "PERIOD(TIMESTAMP(6))", "struct<begin:timestamp_ntz,end:timestamp_ntz>"),
    ("PT", 12, None, 0, None, "PERIOD(TIME(0))", "struct<begin:string,end:string>"),
    ("PZ", 16, None, 0, None, "PERIOD(TIME(0) WITH TIME ZONE)", "struct<begin:string,end:string>"),
    ("UT", 8, None, None, "MONEY_T", "MONEY_T", "string"),
    ("UT", 8, None, None, None, "<Unknown> UT", "string"),
    ("++", 0, None, None, None, "TD_ANYTYPE", None),
    ("N", 22, -128, -128, None, "NUMBER(*)", "decimal(38,18)"),
    ("N ", 22, -128, -128, None, "NUMBER(*)", "decimal(38,18)"),
    ("N", 22, -128, 2, None, "NUMBER(*,2)", "decimal(38,2)"),
    ("N", 22, 10, 0, None, "NUMBER(10)", "decimal(10,0)"),
    ("N", 22, 10, -128, None, "NUMBER(10)", "decimal(10,0)"),
    ("N", 22, 12, 4, None, "NUMBER(12,4)", "decimal(12,4)"),
    ("A1", 4000, None, None, "TAG_LIST", "SYSUDTLIB.TAG_LIST", "string"),
    ("A1", 4000, None, None, None, "<Unknown> A1", "string"),
    ("AN", 4000, None, None, None, "<Unknown> AN", "string"),
    ("JN", 16000, None, None, None, "JSON(16000)", "string"),
    ("VA", 0, None, None, None, "TD_VALIST", None),
    ("XM", 2097088000, None, None, None, "XML", "string"),
    ("ZZ", 4, None, None, None, "<Unknown> ZZ", None),
    ("Q ", 4, None, None, None, "<Unknown> Q", None),
    # A parameter the text prints is NULL: the text is NULL too.
    ("CV", None, None, None, None, None, None),
    ("D ", 8, 18, None, None, None, None),
    ("N", 22, None, 0, None, None, None),
    # Scale above precision has no Spark type.
    ("D ", 8, 4, 6, None, "DECIMAL(4,6)", None),
    (None, None, None, None, None, None, None),
]


def _decode(spark, rows):
    df = spark.createDataFrame([r[:5] + (0,) for r in rows], CATALOG_DDL)
    return df.select(source_type_text().alias("t"), spark_type_sql().alias("s"), unsupported_reason().alias("r")).collect()


def test_every_type_code(spark):
    got = _decode(spark, TYPE_CASES)
    for case, row in zip(TYPE_CASES, got):
        assert (row["t"], row["s"]) == (case[5], case[6]), case


def test_all_43_codes_covered():
    codes = {c[0].rstrip() for c in TYPE_CASES if c[0]}
    from wareshift.functions.types import KNOWN_CODES

    assert set(KNOWN_CODES) <= codes
    assert len(KNOWN_CODES) == 43


@pytest.mark.parametrize(
    "code,expected",
    [(None, "no_type"), ("++", "needs_override"), ("VA", "needs_override"), ("ZZ", "unknown_code"), ("CV", "bad_parameters"), ("I8", None)],
)
def test_unsupported_reason(spark, code, expected):
    row = spark.createDataFrame([(code, None, None, None, None, 0)], CATALOG_DDL).select(unsupported_reason().alias("r")).first()
    assert row["r"] == expected


INDEX_CASES = [
    ("P", "Nonpartitioned primary index"),
    ("Q", "Partitioned primary index"),
    ("S", "Secondary index"),
    ("J", "n index"),
    ("N", "Hash index"),
    ("K", "Primary key"),
    ("U", "Unique constraint"),
    ("V", "Value-ordered secondary index"),
    ("H", "Hash-ordered ALL covering secondary index"),
    ("O", "Valued-ordered ALL covering secondary index"),
    ("I", "dering column of a composite secondary index"),
    ("G", "Geospatial non-unique secondary index."),
    ("M", "Multi column statistics"),
    ("D", "Derived column partition statistics"),
    ("1", "field1 column of a join or hash index"),
    ("2", " field2 column of a join or hash index"),
    ("P ", "Nonpartitioned primary index"),
    ("p", None),
    ("?", None),
    (None, None),
]


def test_every_index_kind(spark):
    df = spark.createDataFrame(INDEX_CASES, "index_type string, expected string")
    for row in df.select("expected", index_label().alias("label")).collect():
        assert row["label"] == row["expected"]


CHARSET_CASES = [
    ("CV", 1, " CHARACTER SET LATIN"),
    ("CF", 2, " CHARACTER SET UNICODE"),
    ("CO", 3, " CHARACTER SET KANJISJIS"),
    ("CV ", 4, " CHARACTER SET GRAPHIC"),
    ("CF", 5, " CHARACTER SET KANJI1"),
    ("CV", 0, ""),
    ("CV", None, ""),
    ("I8", 1, ""),
    (None, 2, ""),
]


def test_every_charset(spark):
    df = spark.createDataFrame(CHARSET_CASES, "column_type string, char_type int, expected string")
    for row in df.select("expected", charset_clause().alias("c")).collect():
        assert row["c"] == row["expected"]


def test_type_text_is_null_safe_in_descriptors(spark):
    from wareshift.operators.catalog import describe_columns

    df = spark.createDataFrame(
        [("DB ", "t", " c1 ", 1025, "CV", None, " X(10) ", None, None, None, 1, "N"),
         ("db", "T ", "c0", 1030, None, None, None, None, None, None, 0, "N")],
        "database_name string, table_name string, column_name string, column_id int, column_type string, "
        "column_length int, column_format string, decimal_total_digits int, decimal_fractional_digits int, "
        "column_udt_name string, char_type int, partitioning_column string",
    )
    rows = sorted(describe_columns(df).collect(), key=lambda r: r["ordinal"])
    assert [tuple(r) for r in rows] == [
        ("DB", "t", "1", "c1", "", "", "X(10)"),
        ("db", "T", "2", "c0", "", "", ""),
    ]
