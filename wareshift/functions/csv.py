"""Quoted comma-delimited text: rendering export records and parsing staged ones.

Export dialect: fields are separated by ``,``; every non-null field is
enclosed in ``"`` with inner quotes doubled; a null field is the bare null
marker; records end with ``\\n`` (a record may span lines inside quotes).
Values Spark types carry as text are written in a form that reads back
exactly: timestamps with all six fraction digits, binary as hex, arrays and
structs as JSON, floating point in Java's shortest round-trip form.

Staged-record syntax (for loading files from other producers): one trailing
CR is dropped; fields split on commas outside double quotes; a quoted field
may hold commas, line feeds and doubled quotes; a bare null marker or an
unquoted empty field is NULL and ``""`` is the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_NULL_MARKER = "\\N"

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

# JSON options that keep microseconds inside arrays and structs. Zoned times are written in UTC: an offset's text has no
# room for the seconds of offsets before standard time.
JSON_OPTIONS = {
    "timeZone": "UTC",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
}

# One field, at the record's start or right after a comma: a quoted run
# (inner quotes doubled) or an unquoted run without commas or quotes.
# Possessive quantifiers keep the regex engine's stack flat on long values.
# A record's syntax is valid exactly when its fields joined by commas give
# the record back.
FIELD_TOKEN = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,"]*+)'

# One record of a file: quoted runs may hold line feeds, unquoted text may
# not; the record ends at a line feed outside quotes or at the end of text.
FILE_RECORD = r'((?:"(?:[^"]++|"")*+"?|[^"\n]++)*+)(?:\n|\z)'


def is_text(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.CharType, T.VarcharType))


def _local_time_text(c: Column) -> Column:
    """A zoneless timestamp with six fraction digits, whatever the session's time zone."""
    text = c.cast("string")
    return F.concat(F.regexp_extract(text, r"^[^.]*", 0), F.lit("."), F.rpad(F.regexp_extract(text, r"\.(\d+)$", 1), 6, "0"))


def value_text(c: Column, dt: T.DataType) -> Column:
    """The value of ``c`` (of type ``dt``) as export text, before quoting."""
    if is_text(dt):
        return c
    if isinstance(dt, T.DateType):
        return F.date_format(c, DATE_FORMAT)
    if isinstance(dt, T.TimestampNTZType):
        return _local_time_text(c)
    if isinstance(dt, T.TimestampType):
        # Written in UTC: an offset's text has no room for the seconds of offsets before standard time.
        seconds = (F.unix_micros(c).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
        utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
        return F.concat(_local_time_text(utc), F.lit("Z"))
    if isinstance(dt, T.BinaryType):
        return F.hex(c)
    if isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c, JSON_OPTIONS)
    return c.cast("string")


def quote(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def render_field(c: Column, dt: T.DataType, null_marker: str, *, fail_on_marker: str | None = None) -> Column:
    """One export field: the quoted value, or the bare null marker for NULL.

    With ``fail_on_marker`` set (the column's name), a text value equal to the
    null marker fails the task instead of being written, since it would read
    back as NULL.
    """
    field = quote(value_text(c, dt))
    if fail_on_marker is not None and is_text(dt):
        field = F.when(
            c == F.lit(null_marker),
            F.raise_error(F.lit(f"text value in column {fail_on_marker} equals the null marker {null_marker!r}")),
        ).otherwise(field)
    return F.when(c.isNull(), F.lit(null_marker)).otherwise(field)


def record(schema: T.StructType, null_marker: str, *, fail_on_marker: bool = True) -> Column:
    """The export record of each row: its fields in schema order joined by commas."""
    fields = [
        render_field(F.col(f"`{f.name}`"), f.dataType, null_marker, fail_on_marker=f.name if fail_on_marker else None)
        for f in schema.fields
    ]
    return F.concat_ws(",", *fields)


def text_to_value(text: Column, dt: T.DataType) -> Column:
    """Inverse of ``value_text``: export text back to a value of type ``dt``.

    Malformed text fails under ANSI casts; JSON and hex that do not parse
    raise an error rather than turning into NULL.
    """
    if is_text(dt):
        return text
    if isinstance(dt, T.DateType):
        return F.to_date(text, DATE_FORMAT)
    if isinstance(dt, T.TimestampNTZType):
        return F.to_timestamp_ntz(text, F.lit(TIMESTAMP_NTZ_FORMAT))
    if isinstance(dt, T.TimestampType):
        return F.to_timestamp(text, TIMESTAMP_FORMAT)
    if isinstance(dt, T.BinaryType):
        decoded = F.unhex(text)
        return F.when(text.isNotNull() & decoded.isNull(), F.raise_error(F.lit("malformed hex field"))).otherwise(
            decoded
        )
    if isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
        parsed = F.from_json(text, dt, {**JSON_OPTIONS, "mode": "FAILFAST"})
        return parsed
    return text.cast(dt)


# --- staged-record parsing ---------------------------------------------------


def record_body(rec: Column) -> Column:
    """The record without one trailing carriage return."""
    return F.regexp_replace(rec, F.lit("\r\\z"), F.lit(""))


def record_tokens(body: Column) -> Column:
    """The raw fields of a syntactically valid record, quotes still in place."""
    return F.regexp_extract_all(body, F.lit(FIELD_TOKEN), 1)


def token_value(tok: Column, null_marker: str = DEFAULT_NULL_MARKER) -> Column:
    """Field text of a raw token: NULL for the bare marker or an unquoted empty field."""
    unquoted = F.replace(F.substring(tok, 2, F.length(tok) - 2), F.lit('""'), F.lit('"'))
    return (
        F.when((tok == F.lit(null_marker)) | (tok == F.lit("")), F.lit(None).cast("string"))
        .when(F.startswith(tok, F.lit('"')), unquoted)
        .otherwise(tok)
    )


def _decimal_pattern(precision: int, scale: int) -> str:
    if scale == 0:
        return r"^[+-]?[0-9]+\z"
    return rf"^[+-]?[0-9]+(?:\.[0-9]{{1,{scale}}})?\z"


_INTEGER = r"^[+-]?[0-9]+\z"
_FLOAT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z|^(?:NaN|[+-]?Infinity)\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"
_HEX = r"^(?:[0-9A-Fa-f]{2})*\z"


def typed_value(v: Column, dt: T.DataType) -> tuple[Column, Column]:
    """Parse field text ``v`` as ``dt`` strictly: returns (value, ok).

    ``ok`` is false when a non-null text is not a value of the type: integers
    in plain digits and in range, decimals within precision and scale, real
    calendar dates as yyyy-MM-dd, timestamps as yyyy-MM-dd HH:mm:ss with up to
    six fraction digits. NULL text is always ok.
    """
    if is_text(dt):
        return v, F.lit(True)
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        val = v.try_cast(dt)
        ok = v.rlike(_INTEGER) & val.isNotNull()
    elif isinstance(dt, T.DecimalType):
        val = v.try_cast(dt)
        ok = v.rlike(_decimal_pattern(dt.precision, dt.scale)) & val.isNotNull()
    elif isinstance(dt, (T.DoubleType, T.FloatType)):
        val = v.try_cast(dt)
        ok = v.rlike(_FLOAT) & val.isNotNull()
    elif isinstance(dt, T.DateType):
        val = F.try_to_date(v, DATE_FORMAT)
        ok = v.rlike(_DATE) & val.isNotNull()
    elif isinstance(dt, T.TimestampNTZType):
        val = v.try_cast(dt)
        ok = v.rlike(_TIMESTAMP) & val.isNotNull()
    elif isinstance(dt, T.TimestampType):
        val = F.try_to_timestamp(v, F.lit(TIMESTAMP_FORMAT))
        ok = val.isNotNull()
    elif isinstance(dt, T.BinaryType):
        val = F.unhex(v)
        ok = v.rlike(_HEX) & val.isNotNull()
    elif isinstance(dt, T.BooleanType):
        val = v.try_cast(dt)
        ok = val.isNotNull()
    elif isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
        val = F.from_json(v, dt, JSON_OPTIONS)
        ok = val.isNotNull()
    else:
        val = v.try_cast(dt)
        ok = val.isNotNull()
    return val, v.isNull() | ok
