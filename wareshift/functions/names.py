"""Name keys used to match catalog, mapping and log names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(c: Column | str) -> Column:
    """Upper-cased with trailing blanks removed: a catalog name as the source compares it."""
    return F.upper(F.rtrim(F.col(c) if isinstance(c, str) else c))


def clean_key(c: Column | str) -> Column:
    """Upper-cased with leading and trailing blanks removed."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def last_segment(path: Column | str) -> Column:
    """Last ``/``-separated segment of an object key."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)
