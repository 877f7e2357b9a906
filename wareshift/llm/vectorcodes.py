"""Vector compression: every part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found in a geometric near-neighbour access tree (GNAT). A
node keeps some entries as split points and gives every other entry to the
nearest of them. For each pair of split points it stores how near and how far
the entries of one lie from the other, so a query's distance to one split point
can rule out all entries of another at once. Bounds are rounded outwards, and
only entries that are strictly further off are ruled out; those left are
compared by whole numbers, ties going to the lower entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareshift.llm.common import stored

#: Components are multiplied by this and rounded down, so that all sums are exact.
SCALE = 1024
#: The largest whole component: squares of differences, summed over a vector, still fit 64 bits.
LARGEST = 1 << 26
#: Up to this component, products and their sums are exact in floating point, which is faster.
FLOAT_LARGEST = 1 << 22
#: Split points of a node, and the most entries that a node compares one by one.
SPLITS = 12
LEAF = 16
#: Part of a distance that covers all rounding of square roots.
SLACK = 1e-9


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``, exact."""
    if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) > FLOAT_LARGEST:
        return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)
    x, y = a.astype(float), b.astype(float)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y * y).sum(axis=1)).astype(np.int64)


class Tree:
    """A GNAT over ``members`` (ascending numbers) of ``entries``."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        self.entries = entries
        self.members = np.arange(len(entries)) if members is None else members
        self.splits = self._spread() if len(self.members) > LEAF else self.members
        self.children: list[Tree] = []
        others = np.setdiff1d(self.members, self.splits)
        if not len(others):
            return
        apart = np.sqrt(_squares(entries[others], entries[self.splits]))
        nearest = apart.argmin(axis=1)
        self.owners = np.unique(nearest)
        self.children = [Tree(entries, others[nearest == j]) for j in self.owners]
        self.low = np.stack([apart[nearest == j].min(axis=0) for j in self.owners]) * (1 - SLACK)
        self.high = np.stack([apart[nearest == j].max(axis=0) for j in self.owners]) * (1 + SLACK)

    def _spread(self) -> np.ndarray:
        """Split points that lie far apart, starting from the lowest member; all members if they are equal."""
        chosen = [0]
        points = self.entries[self.members]
        apart = _squares(points, points[:1])[:, 0]
        while len(chosen) < SPLITS and apart.max() > 0:
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, _squares(points, points[chosen[-1:]])[:, 0])
        return np.sort(self.members[chosen]) if len(chosen) > 1 else self.members

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point and its squared distance."""
        found = np.full(len(points), len(self.entries))
        best = np.full(len(points), np.iinfo(np.int64).max)
        self._search(points, np.arange(len(points)), found, best)
        return found, best

    def _search(self, points: np.ndarray, rows: np.ndarray, found: np.ndarray, best: np.ndarray) -> None:
        squares = _squares(points[rows], self.entries[self.splits])
        at = squares.argmin(axis=1)
        least, entry = squares[np.arange(len(rows)), at], self.splits[at]
        better = (least < best[rows]) | ((least == best[rows]) & (entry < found[rows]))
        found[rows[better]], best[rows[better]] = entry[better], least[better]
        if not self.children:
            return
        apart = np.sqrt(squares)
        # The nearest split point's entries come first: they bring the distance to beat down.
        for own in (True, False):
            for j, child in enumerate(self.children):
                some = np.flatnonzero((at == self.owners[j]) == own)
                reach = np.sqrt(best[rows[some]])[:, None] * (1 + SLACK)
                near, far = apart[some] * (1 - SLACK), apart[some] * (1 + SLACK)
                out = (near - reach > self.high[j]) | (far + reach < self.low[j])
                some = some[~out.any(axis=1)]
                if len(some):
                    child._search(points, rows[some], found, best)


@dataclass(frozen=True)
class Codebooks:
    """One array of entries (whole numbers) for each part of a vector, all of the same shape."""

    parts: list[np.ndarray]

    def text(self) -> str:
        """All components in order of part, entry and place, joined by commas."""
        return ",".join(str(x) for part in self.parts for x in part.ravel().tolist())


def whole_vectors(df: DataFrame, vector_column: str) -> DataFrame:
    """(row, vector): the rows whose vector can be compressed, with its components as whole numbers.

    Rows whose vector is NULL, empty or holds NULL or non-finite components are
    left out; components too large for exact sums fail with an error.
    """
    rows = df.select(F.struct("*").alias("row"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    too_large = F.raise_error(F.lit("a vector component is too large to be compressed")).cast("int")
    whole = lambda x: F.when(F.abs(x) * SCALE > LARGEST, too_large).otherwise(F.floor(x * SCALE).cast("int"))
    return rows.select("row", F.transform("vector", whole).alias("vector"))


def _parts(column: pa.ListArray, parts: int) -> list[np.ndarray]:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return np.split(flat.reshape(len(column), -1), parts, axis=1)


def _sums(books: Codebooks):
    """For each part and entry, the number and the sum of the vectors nearest to it: one table for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(entries) for entries in books.parts]
        counts = [np.zeros(len(entries), np.int64) for entries in books.parts]
        sums = [np.zeros(entries.shape, np.int64) for entries in books.parts]
        for batch in batches:
            for p, points in enumerate(_parts(batch.column("vector"), len(trees)) if len(batch) else []):
                code, _ = trees[p].nearest(points)
                counts[p] += np.bincount(code, minlength=len(counts[p]))
                np.add.at(sums[p], code, points)
        for p in range(len(trees)):
            used = np.flatnonzero(counts[p])
            yield pa.RecordBatch.from_pydict({"part": pa.array([p] * len(used), pa.int32()), "entry": pa.array(used, pa.int32()), "n": pa.array(counts[p][used]), "sums": pa.array(sums[p][used].tolist(), pa.list_(pa.int64()))})

    return run


def fit(vectors: DataFrame, order_column: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks for ``whole_vectors``, whose length ``parts`` must divide; None if there are no vectors.

    They start as the vectors with the ``entries`` least values of the row's
    ``order_column`` (NULL last, ties by vector) and move ``rounds`` times to the
    mean, rounded down, of the parts nearest to them. An entry that is nearest
    to none stays. Only entries and their sums reach the driver.
    """
    first = vectors.orderBy(F.col("row")[order_column].asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first:
        return None
    books = Codebooks(np.split(np.array([r["vector"] for r in first], np.int64), parts, axis=1))
    width = books.parts[0].shape[1]
    for _ in range(rounds):
        found = vectors.select("vector").mapInArrow(_sums(books), "part int, entry int, n long, sums array<long>")
        found = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
        moved = [part.copy() for part in books.parts]
        for r in found.collect():
            moved[r["part"]][r["entry"]] = [x // r["n"] for x in r["sums"]]
        books = Codebooks(moved)
    return books


def encoded(vectors: DataFrame, books: Codebooks | None) -> DataFrame:
    """(row, codes, error): ``whole_vectors`` with the entry of each part and the squared distance to them all.

    Repeated rows are encoded alike; without codebooks the result is empty.
    """
    schema = T.StructType([vectors.schema["row"], T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    if books is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(entries) for entries in books.parts]
        for batch in batches:
            if len(batch):
                found = [tree.nearest(points) for tree, points in zip(trees, _parts(batch.column("vector"), len(trees)))]
                codes = pa.array(np.stack([code for code, _ in found], axis=1).tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("row"), codes, pa.array(sum(error for _, error in found))], ["row", "codes", "error"])

    return vectors.mapInArrow(run, schema)


def compressed_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for every vector that can be compressed.

    ``code`` has two hex digits a part; ``label_error`` sums the errors of all
    vectors with the same label, NULLs together. An empty table gives an empty
    result.
    """
    narrow = df.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    vectors = stored(whole_vectors(narrow, "vector").withColumn("row", F.struct("row.id", "row.label")), "whole-vectors")
    books = fit(vectors, "id")
    found = stored(encoded(vectors, books).select("row.id", "row.label", "codes", "error"), "encoded")
    # Stored, so that Spark knows its size before it deals out the vectors: few labels are sent to all tasks.
    labels = stored(found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    digest = F.sha2(F.lit(books.text() if books else ""), 256)
    return found.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(F.col("id").alias(id_column), code.alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))
