"""Target tables: naming, replacing and all-or-nothing loading.

A mapping names its target as ``target_database.target_schema.target_table``.
When the session has a catalog registered under ``target_database``
(``spark.sql.catalog.<name>``), the target lives there as
``<catalog>.<schema>.<table>``. Otherwise it lives in the session catalog, in
a database named after the target database and schema; different pairs of them
never share a database.

Loads never touch an existing target until the new rows are in place: rows
go into a fresh table first, and only a finished load is swapped in by
renames. A failed load drops the table it made and leaves the target as it
was. A journal of the renames lets the next run finish those that a crash cut
short.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wareshift.operators.schema import TableSpec
from wareshift.session import checkpointed

_IDENT = re.compile(r"[^0-9A-Za-z_]+")
_WORDS = re.compile(r"[a-z0-9]+(?:_[a-z0-9]+)*")


def _quote(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


def _plain(part: str) -> str:
    return _IDENT.sub("_", part.strip()).strip("_").lower() or "_"


def database_name(target_database: str, target_schema: str) -> str:
    """The session-catalog database of a target database and schema (case and outer blanks don't count).

    Two underscores part the names. Names that hold these themselves, or signs
    that a database can't, are told apart by a digest at the end.
    """
    exact = [target_database.strip().lower(), target_schema.strip().lower()]
    name = "__".join(_plain(part) for part in exact)
    if all(_WORDS.fullmatch(part) for part in exact):
        return name
    return f"{name}___{hashlib.sha256(chr(0).join(exact).encode()).hexdigest()[:12]}"


class IncompleteLoad(RuntimeError):
    """The stage doesn't hold the rows that were exported."""


@dataclass(frozen=True)
class TargetName:
    catalog: str | None
    database: str
    table: str

    @property
    def sql(self) -> str:
        parts = ([self.catalog] if self.catalog else []) + [self.database, self.table]
        return ".".join(_quote(p) for p in parts)

    @property
    def within_catalog(self) -> str:
        """The name that a rename takes: without the catalog."""
        return f"{_quote(self.database)}.{_quote(self.table)}"

    def sibling(self, table: str) -> "TargetName":
        return TargetName(self.catalog, self.database, table)


class SwapJournal:
    """Which tables are about to take each other's place, kept as small files under ``path`` until it's done."""

    SCHEMA = "swap string, ended boolean, place int, catalog string, database string, fresh string, target string, old string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _write(self, rows: list[tuple]) -> None:
        # Each note has a folder of its own, as tables loaded side by side must not share a commit folder.
        self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.json(f"{self.path}/note-{uuid.uuid4().hex}")

    def begin(self, moves: list[tuple[TargetName, TargetName, TargetName]]) -> str:
        """Note (filled table, its target, the name the earlier target takes) for each; returns the swap's id."""
        swap = uuid.uuid4().hex
        self._write([(swap, False, i, t.catalog, t.database, fresh.table, t.table, old.table) for i, (fresh, t, old) in enumerate(moves)])
        return swap

    def end(self, swap: str) -> None:
        self._write([(swap, True, None, None, None, None, None, None)])

    def unfinished(self) -> dict[str, list[tuple[TargetName, TargetName, TargetName]]]:
        """The moves of every swap that began and didn't end."""
        try:
            notes = self.spark.read.schema(self.SCHEMA).option("recursiveFileLookup", "true").json(self.path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return {}
            raise
        open_ones = notes.where("not ended").join(notes.where("ended").select("swap"), "swap", "left_anti").orderBy("swap", "place")
        found: dict[str, list] = {}
        for r in open_ones.collect():
            found.setdefault(r["swap"], []).append(tuple(TargetName(r["catalog"], r["database"], r[c]) for c in ("fresh", "target", "old")))
        return found


class TargetCatalog:
    """Where mapped targets live, and the operations a full refresh needs.

    ``location`` (optional) is the folder under which session-catalog
    databases are created, otherwise a new one in the session's warehouse;
    ``prefix`` is put in front of their names, so separate environments (or
    test runs) do not share tables. ``journal`` (optional) is a folder for notes
    on renames under way; ``recover`` finishes those of a run that crashed.
    """

    def __init__(self, spark: SparkSession, location: str | None = None, prefix: str = "", journal: str | None = None):
        self.journal = SwapJournal(spark, journal) if journal else None
        self.spark = spark
        self.location = location.rstrip("/") if location else None
        self.prefix = prefix

    def name(self, target_database: str, target_schema: str, target_table: str) -> TargetName:
        if None in (target_database, target_schema, target_table):
            raise ValueError(f"incomplete target name {target_database}.{target_schema}.{target_table}")
        conf_key = f"spark.sql.catalog.{target_database.strip()}"
        if self.spark.conf.get(conf_key, None):
            return TargetName(target_database.strip(), target_schema.strip(), target_table.strip())
        return TargetName(None, self.prefix + database_name(target_database, target_schema), target_table.strip())

    def _ensure_database(self, target: TargetName) -> None:
        if target.catalog:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(target.catalog)}.{_quote(target.database)}")
            return
        # Folders of a database that an earlier, forgotten catalog held are left alone.
        path = f"{self.location}/{target.database}.db" if self.location else f"{self._warehouse()}/{target.database}-{uuid.uuid4().hex[:12]}.db"
        quoted = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(target.database)} LOCATION '{quoted}'")

    def _warehouse(self) -> str:
        return self.spark.conf.get("spark.sql.warehouse.dir").rstrip("/")

    def exists(self, target: TargetName) -> bool:
        return self.spark.catalog.tableExists(target.sql)

    def _create(self, target: TargetName, spec: TableSpec) -> None:
        # A configured catalog has its own table format.
        self.spark.sql(f"CREATE TABLE {target.sql} ({spec.ddl()})" + ("" if target.catalog else " USING parquet"))

    def _drop(self, target: TargetName) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {target.sql}")

    def _rename(self, src: TargetName, dst: TargetName) -> None:
        self.spark.sql(f"ALTER TABLE {src.sql} RENAME TO {dst.within_catalog}")

    def replace_empty(self, target: TargetName, spec: TableSpec) -> None:
        """Recreate ``target`` empty with the spec's columns, discarding earlier rows and schema.

        A configured catalog replaces it in one step; in the session catalog,
        which can't, an empty table is swapped in.
        """
        self._ensure_database(target)
        if target.catalog:
            self.spark.sql(f"CREATE OR REPLACE TABLE {target.sql} ({spec.ddl()})")
            return
        fresh = target.sibling(f"{target.table}__new_{uuid.uuid4().hex[:8]}")
        self._create(fresh, spec)
        try:
            self.swap_in([(fresh, target)])
        except Exception:
            self._drop(fresh)
            raise

    def prepare(self, target: TargetName, spec: TableSpec) -> TargetName:
        """Create the empty table a load fills before it replaces ``target``."""
        self._ensure_database(target)
        fresh = target.sibling(f"{target.table}__load_{uuid.uuid4().hex[:8]}")
        self._create(fresh, spec)
        return fresh

    def fill(self, fresh: TargetName, rows: DataFrame, expected: int | None = None) -> int:
        """Insert ``rows`` (by position) into a prepared table; returns their number, which must be ``expected`` if given."""
        observed = Observation("load")
        rows.observe(observed, F.count(F.lit(1)).alias("rows")).write.insertInto(fresh.sql)
        loaded = int(observed.get["rows"])
        if expected is not None and loaded != expected:
            raise IncompleteLoad(f"{loaded} rows were staged for {fresh.table}, {expected} were exported")
        return loaded

    def commit(self, fresh: TargetName, target: TargetName, rows: DataFrame, expected: int | None = None) -> int:
        """Insert ``rows`` (by position) into ``fresh`` and swap it in as ``target``.

        On any failure the prepared table is dropped and ``target`` keeps its
        rows; with ``expected`` given, another number of rows is a failure.
        Returns the number of rows loaded.
        """
        try:
            loaded = self.fill(fresh, rows, expected)
            self.swap_in([(fresh, target)])
        except Exception:
            self._drop(fresh)
            raise
        return loaded

    def insert(self, target: TargetName, rows: DataFrame) -> int:
        """Add ``rows`` (by position) to an existing target, which keeps its own; returns their number."""
        return self.fill(target, rows)

    def renew(self, target: TargetName, spec: TableSpec, rows: DataFrame, key: str) -> int:
        """Replace the target's rows that share a key with ``rows`` by these; all its other rows stay.

        A NULL key matches nothing. The new contents go to a table of their own
        that is swapped in, so a failure leaves the target as it was. Returns the
        number of ``rows`` loaded.
        """
        current = self.table(target)
        matched = rows.select(F.col(key).alias("_key"))
        others = current.where(F.col(key).isNotNull()).join(matched, F.col(key) == F.col("_key"), "left_anti")
        observed = Observation("renewed")
        renewed = rows.observe(observed, F.count(F.lit(1)).alias("rows"))
        self.commit(self.prepare(target, spec), target, renewed.union(others).union(current.where(F.col(key).isNull())))
        return int(observed.get["rows"])

    def abandon(self, fresh: TargetName) -> None:
        """Drop a prepared table that will not be committed."""
        self._drop(fresh)

    def load(self, target: TargetName, spec: TableSpec, rows: DataFrame) -> int:
        """Full refresh: ``rows`` (by position) become the target's only rows; returns the row count.

        Rows are inserted into a new table first; the target is replaced
        only once the insert has finished, so a failed load keeps the old
        target and its rows.
        """
        return self.commit(self.prepare(target, spec), target, rows)

    def swap_in(self, pairs: list[tuple[TargetName, TargetName]]) -> None:
        """Put each filled table (first) in its target's place (second): all of them, or none if a rename fails."""
        moves = [(fresh, target, target.sibling(f"{target.table}__old_{uuid.uuid4().hex[:8]}")) for fresh, target in pairs]
        swap = self.journal.begin(moves) if self.journal else None
        done: list[tuple[TargetName, TargetName]] = []
        try:
            for fresh, target, old in moves:
                if self.exists(target):
                    self._rename(target, old)
                    done.append((target, old))
                self._rename(fresh, target)
                done.append((fresh, target))
        except Exception:
            for before, now in reversed(done):
                self._rename(now, before)
            if swap:
                self.journal.end(swap)
            raise
        self._retire(moves, swap)

    def _retire(self, moves: list[tuple[TargetName, TargetName, TargetName]], swap: str | None) -> None:
        for _, _, old in moves:
            self._drop(old)
        if swap:
            self.journal.end(swap)

    def recover(self) -> int:
        """Finish every swap that a crashed run left half done; returns their number.

        The tables to be swapped in were filled and checked before the first
        rename, so the swap is carried on; a target whose new table is gone gets
        its earlier rows back. No other run may be loading these targets.
        """
        unfinished = self.journal.unfinished() if self.journal else {}
        for swap, moves in unfinished.items():
            for fresh, target, old in moves:
                if self.exists(fresh):
                    if self.exists(target):
                        self._rename(target, old)
                    self._rename(fresh, target)
                elif not self.exists(target) and self.exists(old):
                    self._rename(old, target)
            self._retire(moves, swap)
        return len(unfinished)

    def create_partitioned(self, target: TargetName, spec: TableSpec, column: str) -> None:
        """Create ``target``, if absent, with a partition for each value of ``column``."""
        self._ensure_database(target)
        source = "" if target.catalog else " USING parquet"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {target.sql} ({spec.ddl()}){source} PARTITIONED BY ({_quote(column)})")

    def refresh_partitions(self, target: TargetName, rows: DataFrame, column: str) -> DataFrame:
        """Bring a partitioned target up to date with ``rows`` by rewriting only partitions whose rows differ.

        Per partition: its value under the name ``column``, ``rows_before``,
        ``rows_after`` and ``rewritten``. Contents are compared by counts and two
        sums of row hashes, so unchanged rows are read but neither shuffled nor
        written, and their files stay. All new files are put in place when the
        write has finished; if it fails, the target stays as it was.
        """
        current = self.table(target)
        names = current.columns

        def contents(df: DataFrame, side: str) -> DataFrame:
            hashes = [F.xxhash64(F.lit(seed), *[F.col(_quote(c)) for c in names]).cast("decimal(20,0)") for seed in (0, 1)]
            return df.groupBy(F.col(_quote(column)).alias("value")).agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum(hashes[0]).alias("a"), F.sum(hashes[1]).alias("b")).alias(side))

        both = contents(current, "old").withColumn("new", F.lit(None)).unionByName(contents(rows, "new").withColumn("old", F.lit(None)))
        both = both.groupBy("value").agg(F.max("old").alias("old"), F.max("new").alias("new"))
        count = lambda side: F.coalesce(F.col(side)["n"], F.lit(0)).cast("long")
        found = checkpointed(both.select("value", count("old").alias("rows_before"), count("new").alias("rows_after"), (~F.col("old").eqNullSafe(F.col("new"))).alias("rewritten")))
        changed = found.where("rewritten and rows_after > 0").select("value")
        if not changed.isEmpty():
            renewed = rows.join(changed, F.col(_quote(column)).eqNullSafe(F.col("value")), "left_semi").select(*[F.col(_quote(c)) for c in names])
            # Few files for each partition, and several tasks for a large one.
            renewed = renewed.hint("rebalance", _quote(column))
            self.overwrite_partitions(target, renewed)
        for r in found.where("rewritten and rows_after = 0").select(F.col("value").cast("string")).collect():
            value = "NULL" if r["value"] is None else "'" + r["value"].replace("\\", "\\\\").replace("'", "\\'") + "'"
            self.spark.sql(f"ALTER TABLE {target.sql} DROP IF EXISTS PARTITION ({_quote(column)} = {value})")
        return found.withColumnRenamed("value", column)

    def overwrite_partitions(self, target: TargetName, rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` hold and no others."""
        # Inserts into a table take this from the session alone; as a write option it has no effect.
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "dynamic")
        try:
            rows.write.insertInto(target.sql, overwrite=True)
        finally:
            self.spark.conf.set(mode, before)

    def create_history(self, table: TargetName, spec: TableSpec, flag: str, load: str) -> None:
        """Create ``table``, if absent, for changes to rows of ``spec``: a boolean ``flag`` and a partition for each ``load``."""
        self._ensure_database(table)
        columns = ", ".join(f"{_quote(c.name)} {c.frame_type.simpleString()}" for c in spec.columns)
        source = "" if table.catalog else " USING parquet"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table.sql} ({columns}, {_quote(flag)} BOOLEAN, {_quote(load)} BIGINT){source} PARTITIONED BY ({_quote(load)})")

    def ensure_batched(self, target: TargetName, spec: TableSpec, batch_column: str) -> None:
        """Create ``target`` (if absent) with the spec's columns plus a ``batch_column`` partition.

        Streaming loads append one partition per micro-batch; a replayed
        batch overwrites its own partition and nothing else.
        """
        self._ensure_database(target)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {target.sql} ({spec.ddl()}, {_quote(batch_column)} BIGINT) "
            f"USING parquet PARTITIONED BY ({_quote(batch_column)})"
        )

    def overwrite_batch(self, target: TargetName, rows: DataFrame, batch_column: str, batch_id: int) -> None:
        """Replace partition ``batch_column = batch_id`` of ``target`` with ``rows`` (by position)."""
        view = f"wareshift_batch_{uuid.uuid4().hex[:12]}"
        rows.createOrReplaceTempView(view)
        try:
            rows.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {target.sql} PARTITION ({_quote(batch_column)} = {int(batch_id)}) "
                f"SELECT * FROM {_quote(view)}"
            )
        finally:
            rows.sparkSession.catalog.dropTempView(view)

    def table(self, target: TargetName) -> DataFrame:
        return self.spark.table(target.sql)

    def columns(self, target: TargetName) -> DataFrame:
        """The target's columns in order: ordinal, column_name, data_type."""
        rows = self.spark.sql(f"DESCRIBE TABLE {target.sql}").collect()
        out = []
        for r in rows:
            name = r["col_name"]
            if not name or name.startswith("#"):
                break
            out.append((len(out) + 1, name, r["data_type"]))
        return self.spark.createDataFrame(out, "ordinal int, column_name string, data_type string")
