"""Vector compression against a search of all entries."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from wareshift.llm import vectorcodes

SCHEMA = "vec_id long, embedding array<float>, label int, row string, vector string, codes string"


def expected(rows: list[tuple]) -> list[tuple]:
    kept = [(i, [math.floor(1024 * x) for x in np.float32(v).tolist()], label) for i, v, label, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // 4
    cut = lambda v, p: v[p * size : (p + 1) * size]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min((apart(cut(v, p), e), k) for k, e in enumerate(books[p]))
    first = sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:256]
    books = [[cut(v, p) for _, v, _ in first] for p in range(4)]
    for _ in range(4):
        new = []
        for p in range(4):
            near = [[] for _ in books[p]]
            for _, v, _ in kept:
                near[nearest(v, p)[1]].append(cut(v, p))
            new.append([[sum(c) // len(some) for c in zip(*some)] if some else e for e, some in zip(books[p], near)])
        books = new
    digest = hashlib.sha256(",".join(str(x) for part in books for e in part for x in e).encode()).hexdigest()
    found = [(i, label, [nearest(v, p) for p in range(4)]) for i, v, label in kept]
    errors = [(i, label, "".join(f"{k:02x}" for _, k in near), sum(d for d, _ in near)) for i, label, near in found]
    return [(i, code, e, sum(x for _, other, _, x in errors if other == label), digest) for i, label, code, e in errors]


def test_codes_match_a_search_of_all_entries(spark):
    rng = random.Random(1)
    vector = lambda: [rng.choice([0.0, 0.25, -0.25, rng.gauss(0, 0.2)]) for _ in range(16)]
    rows = [(i * 3 % 401, vector(), rng.choice([None, 1, 2])) for i in range(400)]
    rows += [(1000 + i, rows[7][1], 1) for i in range(60)] + rows[:2] + [(None, vector(), 5)]
    rows += [(2000, None, 1), (2001, [None] + vector()[1:], 1), (2002, [float("nan")] + vector()[1:], 1), (2003, [float("inf")] + vector()[1:], 1), (2004, [], 1)]
    table = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(3)
    found = vectorcodes.compressed_vectors(table).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(rows)))


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5, 1.0, 2.0, -3.0], None), (2, [0.5, 1.0, 2.0, -3.0], None)]
    found = vectorcodes.compressed_vectors(spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)).collect()
    assert [(r.code, r.error) for r in found] == [("00000000", 0)] * 2
    assert vectorcodes.compressed_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("largest", [3, 1000, vectorcodes.FLOAT_LARGEST, vectorcodes.LARGEST])
def test_tree_finds_the_nearest_entry(largest):
    rng = np.random.default_rng(largest)
    entries = rng.integers(-largest, largest, (256, 4), endpoint=True)
    points = np.concatenate([rng.integers(-largest, largest, (500, 4), endpoint=True), entries])
    squares = ((points[:, None].astype(object) - entries[None]) ** 2).sum(axis=2)
    code, square = vectorcodes.Tree(entries).nearest(points)
    assert (code == squares.argmin(axis=1)).all() and (square == squares.min(axis=1)).all()


def test_tree_rules_out_most_entries_of_clustered_ones():
    rng = np.random.default_rng(5)
    centres = rng.integers(-10_000, 10_000, (12, 4))
    entries = (centres[:, None] + rng.integers(-50, 50, (12, 20, 4))).reshape(-1, 4)
    seen = []
    real, vectorcodes._squares = vectorcodes._squares, lambda a, b: seen.append(len(a) * len(b)) or real(a, b)
    try:
        tree = vectorcodes.Tree(entries)
        seen.clear()
        tree.nearest(entries)
    finally:
        vectorcodes._squares = real
    assert sum(seen) < len(entries) ** 2 / 3
