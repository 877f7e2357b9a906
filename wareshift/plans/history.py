"""A target's history: every version of its rows, and the loads that brought them.

The history lies beside the target as a table of changes, with a partition for
each load: rows that it brought and the target lacked, and rows that it no
longer brought. A load adds its partition when all is written and never touches
earlier ones, so a failed load leaves the history as it was, and the cost of
keeping a load grows with what it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from wareshift.operators.schema import TableSpec
from wareshift.plans.targets import TargetCatalog, TargetName

LOAD, APPEARED = "_load", "_appeared"


class TargetHistory:
    """The history of ``target``, whose rows have the columns of ``spec``; text is kept as brought, without padding."""

    def __init__(self, targets: TargetCatalog, target: TargetName, spec: TableSpec):
        self.targets = targets
        self.spec = spec
        self.table = target.sibling(f"{target.table}__history")
        self.columns = [F.col("`" + name.replace("`", "``") + "`") for name in spec.names]

    def _changes(self) -> DataFrame:
        return self.targets.table(self.table)

    def add(self, rows: DataFrame) -> int:
        """Record the next load, which brought ``rows`` (by position); returns their number.

        Whole rows are compared, NULL being equal to NULL; repeated rows count
        once. A load that brings what the last one did adds and closes nothing.
        Loads of one target must not overlap.
        """
        self.targets.create_history(self.table, self.spec, APPEARED, LOAD)
        changes = self._changes()
        load = (changes.agg(F.max(LOAD).alias("last")).first()["last"] or 0) + 1
        observed = Observation("history")
        brought = rows.observe(observed, F.count(F.lit(1)).alias("rows")).toDF(*self.spec.names)
        known = changes.where(F.col(APPEARED).isNotNull())
        both = known.unionByName(brought.withColumns({APPEARED: F.lit(None).cast("boolean"), LOAD: F.lit(None).cast("long")}))
        # NULL sorts first, so the greatest pair is the latest change known of a row.
        rows_seen = both.groupBy(*self.columns).agg(F.max(F.struct(LOAD, APPEARED)).alias("_last"), F.max(F.col(LOAD).isNull()).alias("_now"))
        changed = rows_seen.where(F.col("_now") != F.coalesce(F.col("_last")[APPEARED], F.lit(False))).select(*self.columns, F.col("_now").alias(APPEARED))
        # A row without content marks the load, also if it changed nothing.
        mark = changes.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in changed.schema.fields])
        self.targets.overwrite_partitions(self.table, changed.union(mark).withColumn(LOAD, F.lit(load).cast("long")))
        return int(observed.get["rows"])

    def versions(self) -> DataFrame:
        """Every version of every distinct row, with ``from_load`` (the load that brought it) and ``to_load``.

        ``to_load`` is the last load that brought the version, NULL while it
        stands. A row that went and came back has a version for each time.
        """
        following = F.lead(LOAD).over(Window.partitionBy(*self.columns).orderBy(LOAD))
        spans = self._changes().where(F.col(APPEARED).isNotNull()).select(
            *self.columns, APPEARED, F.col(LOAD).cast("int").alias("from_load"), (following - 1).cast("int").alias("to_load")
        )
        return spans.where(APPEARED).drop(APPEARED)
