"""Helpers shared by the corpus operators: words, intermediate tables and distributed running totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from wareshift.session import new_work_dir

#: Words are runs of anything but blank, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order (NULL: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, written as Parquet to the session's shared work folder and read back.

    Later steps then restart from the files when an executor is lost.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition: the columns agree, NULL agreeing with NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def with_running_start(df: DataFrame, group: str, part: str, order: list[str], amount: str, into: str) -> DataFrame:
    """Adds ``into``: the sum of ``amount`` over a group's earlier rows.

    A group may hold any share of the rows: ``part`` cuts it into consecutive
    ranges of ``order``; each range is summed on its own, and only the sums of
    the ranges are ordered within the group.
    """
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = (
        df.groupBy(group, part)
        .agg(F.sum(amount).alias("_sum"))
        .select(F.col(group).alias("_group"), F.col(part).alias("_part"), (F.sum("_sum").over(before) - F.col("_sum")).alias("_base"))
    )
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("_within", F.sum(amount).over(within) - F.col(amount))
        .join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col(part) == F.col("_part")))
        .withColumn(into, F.col("_base") + F.col("_within"))
        .drop("_group", "_part", "_base", "_within")
    )
