"""Near-duplicate documents by SimHash fingerprints and a pigeonring filter.

A text's fingerprint has a bit set where over half of its shingles' 64-bit
hashes have it set; texts are linked when their fingerprints differ in at most
two bits. Candidates come from a ring of five segments: if two fingerprints
differ in at most two bits, some segment starts a chain whose first 1, 2, 3
and 4 segments differ in at most 0, 0, 1 and 1 bits (their proportional share
of the budget). Such a chain agrees fully in three of its segments, about 38
bits, and those bits are the join key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareshift.llm.common import stored
from wareshift.llm.components import connected_components

MAX_DISTANCE = 2
#: Bits of each segment of the ring, from the lowest bit up.
SEGMENTS = (13, 13, 13, 13, 12)
#: Shingles hashed before their bits are counted, so that a long text needs little memory.
BLOCK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    A-Z count as a-z. A text shorter than a shingle is one shingle; a text
    without words (or None) has fingerprint 0.
    """
    # Bytes are lower-cased and split by ASCII rules only, as wanted here.
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    length = min(shingle, len(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = len(tokens) - length + 1
    starts, ends = starts[:n].tolist(), ends[length - 1 :].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at : at + BLOCK], ends[at : at + BLOCK])
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash fingerprint of a text column as a long."""

    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of_batches(text)


def _segment_masks() -> list[int]:
    starts = [0, *accumulate(SEGMENTS)]
    return [((1 << width) - 1) << starts[i] for i, width in enumerate(SEGMENTS)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _budgets() -> list[int]:
    """Bits that the first 1, 2, ... segments of a chain may differ in together."""
    return [MAX_DISTANCE * n // len(SEGMENTS) for n in range(1, len(SEGMENTS) + 1)]


def chain_keys() -> list[int]:
    """Bit masks of the segments on which some chain within its budgets must agree."""
    masks, budgets, n = _segment_masks(), _budgets(), len(SEGMENTS)
    spare = budgets[n - 2]
    keys = set()
    for start in range(n):
        for differing in combinations(range(n - 1), spare):
            if all(sum(d <= at for d in differing) <= budgets[at] for at in range(n - 1)):
                keys.add(sum(masks[(start + i) % n] for i in range(n - 1) if i not in differing))
    return sorted(keys)


def within_chain_budgets(a: Column, b: Column) -> Column:
    """Whether from some segment on, every chain of segments differs in no more bits than its budget."""
    masks, budgets, n = _segment_masks(), _budgets(), len(SEGMENTS)
    differing = a.bitwiseXOR(b)
    chains = []
    for start in range(n):
        chain = [sum(masks[(start + i) % n] for i in range(length)) for length in range(1, n + 1)]
        chains.append(reduce(lambda x, y: x & y, [F.bit_count(differing.bitwiseAND(F.lit(_signed(m)))) <= budget for m, budget in zip(chain, budgets)]))
    return reduce(lambda x, y: x | y, chains)


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints (column ``fingerprint``, distinct) at most two bits apart.

    Two fingerprints alone under a chain key are compared directly. Where more
    share one, pairs could grow with the square of the group; there each
    fingerprint is listed under the 65 values at most one bit away instead. Two
    fingerprints are within two bits exactly if they share such a value, which
    at most 65 can, and all that share one are linked to the least of them.
    """
    fp = F.col("fingerprint")
    keys = prints.select(
        fp,
        F.explode(F.array(*[F.struct(F.lit(i).alias("chain"), fp.bitwiseAND(F.lit(_signed(mask))).alias("bits")) for i, mask in enumerate(chain_keys())])).alias("key"),
    ).select("fingerprint", "key.chain", "key.bits")
    shared = stored(
        keys.groupBy("chain", "bits").agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("n > 1"),
        "chains",
    )
    a, b = F.col("a"), F.col("b")
    lone = shared.where("n = 2").where(within_chain_budgets(a, b)).where(F.bit_count(a.bitwiseXOR(b)) <= MAX_DISTANCE).select("a", "b")
    crowded = keys.join(shared.where("n > 2").select("chain", "bits"), ["chain", "bits"], "left_semi").select("fingerprint").distinct()
    near = [fp, *[fp.bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(64)]]
    meeting = crowded.select(fp, F.explode(F.array(*near)).alias("near")).groupBy("near").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    met = meeting.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).where("a != b")
    return lone.unionByName(met).distinct()


def _classes(prints: DataFrame) -> DataFrame:
    """(fingerprint, first_id, component, component_id): each fingerprint's least id and its component's."""
    owners = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprints")
    members = connected_components(links(owners.select("fingerprint")))
    joined = owners.join(members, owners["fingerprint"] == members["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    joined = stored(joined, "classes")
    # Of a component's fingerprints the one with the least (id, fingerprint) stands for it; ids of NULL come last.
    order = F.struct(F.col("first_id").isNull().alias("none"), "first_id", "fingerprint")
    chosen = joined.groupBy("component").agg(F.min(order).alias("first"))
    return joined.join(chosen, "component").select("fingerprint", "component", F.col("first.first_id").alias("component_id"), F.col("first.fingerprint").alias("chosen"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most two bits are linked;
    ``component_id`` is the least id reachable over links, the document's own
    included. Defined results: a NULL or blank text has fingerprint zero and is
    linked like any other; repeated rows each get a row; a NULL id keeps its
    row and never becomes a component's id (a component of NULL ids only has
    NULL); an empty table gives an empty result; other columns are ignored.
    """
    prints = stored(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle).alias("fingerprint")), "simhash")
    classes = _classes(prints).select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the least id.

    Rows are told apart by id and fingerprint, so of repeated rows one stays,
    and rows without an id stay unless they are near-duplicates of another.
    """
    marked = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle).alias("fingerprint"))
    prints = stored(marked.select("id", "fingerprint"), "simhash")
    kept = _classes(prints).where("fingerprint = chosen").select("chosen", "component_id").hint("merge")
    one = marked.join(kept, (F.col("fingerprint") == F.col("chosen")) & F.col("id").eqNullSafe(F.col("component_id")), "left_semi")
    return one.dropDuplicates(["fingerprint", "id"]).select("row.*")
