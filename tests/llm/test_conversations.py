"""Chat formatting and the prefix tree of conversations against plain versions."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wareshift.llm import chat, prefixtree

ROWS = "conv_id long, turn long, role string, text string, turns string, key string"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Chat turns made up for the test: control strings, NULLs, repeated rows, odd roles and a very long text."""
    rng = random.Random(1)
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<||", "a<", "|im_end|>", "", None, "é 👍🏽\n\n", "<|n|>", "\\Q x \\E", "w " * 50_000]
    roles = ["user", "assistant", "system", None, "odd\nrole", "<|im_start|>", "<"]
    found = [(c, rng.choice([None, 0, 1, 2, 3]), rng.choice(roles), rng.choice(texts)) for c in range(40) for _ in range(rng.randrange(1, 6))]
    return found + found[:5] + [(None, 1, "user", "x")]


def turns_of(rows: list[tuple]) -> dict:
    found = {}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode())):
        found.setdefault(c, []).append((role or "", text or ""))
    return found


def test_formatted_conversations_are_read_back(spark, rows):
    table = spark.createDataFrame([(*r, "a", "b") for r in rows], ROWS)
    found = {r.conv_id: r for r in chat.formatted_conversations(chat.conversations(table)).collect()}
    want = turns_of(rows)
    assert set(found) == set(want)
    for c, turns in want.items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        r = found[c]
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt))
    assert chat.formatted_conversations(chat.conversations(table.limit(0))).count() == 0


def test_segments_and_turn_order(spark):
    orders = {"ua": True, "sua": True, "uaua": True, "": False, "u": False, "au": False, "uua": False, "us": False, "uas": False, "uax": False, "uxa": False}
    roles = {"u": "user", "a": "assistant", "s": "system", "x": "other"}
    table = spark.createDataFrame([(i, [(roles[r], r) for r in order]) for i, order in enumerate(orders)], "conv_id long, turns array<struct<role:string,text:string>>")
    found = chat.formatted(table).orderBy("conv_id").collect()
    assert [r.in_order for r in found] == list(orders.values())
    assert [tuple(s) for s in found[0].segments] == [("<|im_start|>user\n", False), ("u", False), ("<|im_end|>\n", False), ("<|im_start|>assistant\n", False), ("a", True), ("<|im_end|>\n", False)]
    with pytest.raises(ValueError):
        chat.Template(opens="<||x")


def expected_nodes(conversations: dict) -> list[tuple]:
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    found = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        children = sum(len(p) == len(path) + 1 for p in below)
        found.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children, len(childless), saved, sha(ends)))
    return sorted(found, key=str)


@pytest.mark.parametrize("shard", [3, 10_000])
def test_prefix_tree_matches_a_plain_one(spark, shard):
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "bb", "ccc"]))
    conversations = {rng.randrange(-20_000, 20_000): [turn() for _ in range(rng.randrange(7))] for _ in range(120)}
    conversations |= {30_000 + i: [("user", "hello"), ("assistant", "hi")] for i in range(60)}
    table = spark.createDataFrame([(*r, "x") for r in conversations.items()], "conv_id long, turns array<struct<role:string,text:string>>, top string").repartition(4)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", shard)
    try:
        found = sorted(map(tuple, prefixtree.prefix_nodes(table).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == expected_nodes(conversations)


def test_prefix_tree_of_little(spark):
    table = spark.createDataFrame([(5, None), (None, None)], "conv_id long, turns array<struct<role:string,text:string>>")
    assert [tuple(r)[:7] for r in prefixtree.prefix_nodes(table).collect()] == [(5, 0, None, 1, 0, 1, 0)]
    assert prefixtree.prefix_nodes(table.limit(0)).count() == 0
