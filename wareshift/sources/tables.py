"""Source tables: where the rows to migrate come from.

A source answers ``read(database, table)`` with a DataFrame of the whole
table, columns in the source's own order (rows are bound to catalog names
by position). ``stable`` says whether two reads see the same rows; an
unstable source (a live database) is landed once before it is scanned twice.
A source that can tell cheaply which of many tables it lacks answers
``missing(tables)``, so that a run over many names needn't try each.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareshift.operators.profile import approx_split_points

DEFAULT_MAX_SESSIONS = 16

# Column types JDBC reads can be split on by range.
SPLITTABLE_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SourceTableNotFound(LookupError):
    """The source has no such table."""

    def __init__(self, database: str, table: str):
        super().__init__(f"source has no table {database}.{table}")


class FolderSource:
    """Tables kept as Parquet under one folder, one ``<table>.parquet`` per table (lower-case name).

    Reads are split by Parquet row groups and files, so they already run in
    parallel without a split column.
    """

    stable = True

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, database: str, table: str) -> str:
        return f"{self.root}/{table.strip().lower()}.parquet"

    def read(self, database: str, table: str, split_on: str | None = None, max_sessions: int = DEFAULT_MAX_SESSIONS) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(database, table))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                raise SourceTableNotFound(database, table) from exc
            raise

    def missing(self, tables: list[tuple[str, str]]) -> set[tuple[str, str]]:
        """Those of the (database, table) pairs that the folder holds no files of, found by listing it once."""
        try:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{self.root}/*.parquet").inputFiles()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            files = []
        # A table is a file or a folder of files, so its name is one part of their paths.
        held = {part for file in files for part in unquote(file).split("/")}
        return {(database, table) for database, table in tables if self.path(database, table).rsplit("/", 1)[-1] not in held}


class CatalogSource:
    """Tables of a Spark catalog, read as ``<database>.<table>`` (optionally inside ``catalog``)."""

    stable = True

    def __init__(self, spark: SparkSession, catalog: str | None = None):
        self.spark = spark
        self.catalog = catalog

    def _name(self, database: str, table: str) -> str:
        parts = ([self.catalog] if self.catalog else []) + [database.strip(), table.strip()]
        return ".".join("`" + p.replace("`", "``") + "`" for p in parts)

    def missing(self, tables: list[tuple[str, str]]) -> set[tuple[str, str]]:
        """Those of the (database, table) pairs that the catalog doesn't know."""
        return {(database, table) for database, table in tables if not self.spark.catalog.tableExists(self._name(database, table))}

    def read(self, database: str, table: str, split_on: str | None = None, max_sessions: int = DEFAULT_MAX_SESSIONS) -> DataFrame:
        name = self._name(database, table)
        if not self.spark.catalog.tableExists(name):
            raise SourceTableNotFound(database, table)
        return self.spark.table(name)


class JdbcSource:
    """A database reached over JDBC; connection options come from the caller and are never logged.

    ``read`` splits the table on a numeric column into up to
    ``max_sessions`` parallel range reads. The column alone is read first, in
    ranges of equal width, to find the values that cut the rows into about
    equal shares. The lowest range is open below (NULLs go there) and the
    highest above, so no row is missed or read twice whatever the values.
    """

    stable = False

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str], split_columns: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.split_columns = {k.upper(): v for k, v in (split_columns or {}).items()}

    def _reader(self):
        return self.spark.read.format("jdbc").option("url", self.url).options(**self.properties)

    def redact(self, text: str) -> str:
        """``text`` with the connection URL and every option value blanked, for logs and errors."""
        for secret in sorted({self.url, *self.properties.values()}, key=len, reverse=True):
            if secret and len(secret) >= 3:
                text = text.replace(secret, "***")
        return text

    def read(self, database: str, table: str, split_on: str | None = None, max_sessions: int = DEFAULT_MAX_SESSIONS) -> DataFrame:
        qualified = f"{database.strip()}.{table.strip()}"
        split_on = split_on or self.split_columns.get(qualified.upper())
        whole = self._reader().option("dbtable", qualified).load()
        if not split_on or max_sessions <= 1:
            return whole
        fields = {f.name.upper(): f for f in whole.schema.fields}
        field = fields.get(split_on.strip().upper())
        if field is None or not isinstance(field.dataType, SPLITTABLE_TYPES):
            return whole
        split_on = field.name
        bounds = (
            self._reader()
            .option("dbtable", qualified)
            .option("pushDownAggregate", "true")
            .load()
            .agg(F.min(split_on).alias("lo"), F.max(split_on).alias("hi"))
            .first()
        )
        if bounds["lo"] is None:
            return whole
        even = (
            self._reader()
            .option("dbtable", qualified)
            .option("partitionColumn", split_on)
            .option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(max_sessions))
            .load()
        )
        points = [r["split_value"] for r in approx_split_points(even.select(split_on), split_on, max_sessions).collect()]
        return self.spark.read.jdbc(self.url, qualified, predicates=range_predicates(split_on, points), properties=self.properties)


def range_predicates(column: str, points: list[int]) -> list[str]:
    """SQL conditions for parallel reads between ``points``: each row, those with NULL too, meets exactly one.

    Between quantiles of the column the reads get about equal rows however
    densely its values lie. Repeated points give no empty reads.
    """
    name = column if column.isidentifier() else '"' + column.replace('"', '""') + '"'
    cuts = sorted(set(points))
    if not cuts:
        return ["1 = 1"]
    between = [f"{name} >= {low} AND {name} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{name} < {cuts[0]} OR {name} IS NULL", *between, f"{name} >= {cuts[-1]}"]


def extract_table(source, database: str, table: str, split_on: str | None = None, max_sessions: int = DEFAULT_MAX_SESSIONS) -> DataFrame:
    """All rows and columns of a source table, read in up to ``max_sessions`` parallel reads."""
    return source.read(database, table, split_on=split_on, max_sessions=max_sessions)
