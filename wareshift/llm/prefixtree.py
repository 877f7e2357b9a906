"""Prefix tree of conversations by vertical bitmaps.

Conversations are handled in shards of bounded size. In a shard each pair of a
position and a turn has a bitmap of the conversations with that turn there. The
tree is walked depth first: a node's conversations, as a bitmap, are intersected
with those of the turns that follow, which gives its children. The nodes of all
shards are then merged by a digest of their turns.

Sums over subtrees need no walk over the merged tree: every distinct node counts
for its smallest conversation only, so each conversation brings its own share to
all nodes on its path, and shares add up over shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareshift.llm.common import stored

ROOT = b""
#: Conversation ids in a row while a node's list of them is put together.
IDS = 4096

NODES = "key binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, goes_on boolean, ends array<long>"


def _shard_nodes(shard: pd.DataFrame) -> list[tuple]:
    """The nodes of one shard's tree, as ``NODES`` lists them.

    A conversation is the smallest of all nodes on its path from depth ``top``
    on; children, leaves and lengths count where it is.
    """
    shard = shard.sort_values("conv_id", kind="stable")
    ids, turns, sizes = shard["conv_id"].tolist(), shard["turns"].tolist(), shard["sizes"].tolist()
    tops, leaves = shard["top"].tolist(), shard["leaf"].tolist()
    postings: dict[tuple, int] = {}
    longer = [0] * (max(map(len, turns), default=0) + 1)
    for i, said in enumerate(turns):
        for at, turn in enumerate(said):
            postings[at, turn] = postings.get((at, turn), 0) | 1 << i
            longer[at] |= 1 << i
    lowest = lambda bits: (bits & -bits).bit_length() - 1
    nodes: list[list] = []
    waiting = [((1 << len(ids)) - 1, 0, ROOT, -1)] if ids else []
    while waiting:
        members, depth, key, parent = waiting.pop()
        least, number = lowest(members), len(nodes)
        on = members & longer[depth]
        ended, ends = members & ~on, []
        while ended:
            i = lowest(ended)
            ends.append(ids[i])
            ended &= ended - 1
        first = tops[least] <= depth
        size = sizes[least][depth - 1] if depth else 0
        count = members.bit_count()
        nodes.append([key, nodes[parent][0] if depth else None, depth, ids[least], count, 0, int(first and not on and leaves[least]), (count - first) * size, on > 0, ends])
        if depth and first:
            nodes[parent][5] += 1
        up = number
        while on:
            turn = turns[lowest(on)][depth]
            child = members & postings[depth, turn]
            waiting.append((child, depth + 1, hashlib.sha256(key + turn).digest(), up))
            on &= ~child
        nodes[number].append(parent)
    for node in reversed(nodes):
        parent = node.pop()
        if parent >= 0:
            nodes[parent][6] += node[6]
            nodes[parent][7] += node[7]
    return nodes


def _nodes(shards: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in NODES.split(", ")]
    for shard in shards:
        yield pd.DataFrame(_shard_nodes(shard), columns=columns)


def _digests(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each key's ``ids`` texts joined by commas; rows come sorted, a key's rows together."""
    key, digest = None, None
    for batch in rows:
        done = []
        for k, ids in zip(batch["key"], batch["ids"]):
            if k != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])


def _end_digests(nodes: DataFrame) -> DataFrame:
    """(key, ends_sha256) of all nodes at which conversations end; a node's ids are never held at once."""
    ends = nodes.select("key", F.explode("ends").alias("id")).groupBy("key", F.floor(F.col("id") / IDS).alias("block"))
    ends = ends.agg(F.array_join(F.sort_array(F.collect_list("id")), ",").alias("ids"))
    return ends.repartition("key").sortWithinPartitions("key", "block").select("key", "ids").mapInPandas(_digests, "key binary, ends_sha256 string")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns of ``conversations`` (conv_id, turns), as a node of their prefix tree.

    ``turns`` holds (role, text) pairs; conversation ids differ and aren't NULL
    (rows without one are left out). Per node: ``conv_id``, the smallest of its
    conversations; ``depth``; ``parent_conv_id`` (NULL at the root); ``n_convs``;
    ``n_children``; ``n_leaves``, childless nodes in its subtree; ``saved_tokens``,
    the characters of last turns that its subtree holds once instead of once for
    each conversation; ``ends_sha256``, a digest of the ids of conversations that
    end there. NULL or no turns end at the root; an empty table has no nodes.
    """
    said = F.transform("turns", lambda t: F.unhex(F.sha2(F.concat_ws("\n", F.length(t["role"]).cast("string"), t["role"], t["text"]), 256)))
    sizes = F.transform("turns", lambda t: F.length(t["text"]))
    rows = conversations.where("conv_id is not null").select("conv_id", F.coalesce(said, F.array()).alias("turns"), F.coalesce(sizes, F.array()).alias("sizes"))
    rows = stored(rows, "turn-digests")
    unknown = rows.withColumns({"top": F.lit(0), "leaf": F.lit(False)})
    first = unknown.mapInPandas(_nodes, NODES).groupBy("key").agg(F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("goes_on").alias("goes_on"))
    first = first.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("depth").cast("int").alias("top"), F.max(~F.col("goes_on")).alias("leaf"))
    known = rows.join(first, F.col("conv_id") == F.col("_conv"), "left")
    known = known.select("conv_id", "turns", "sizes", F.coalesce("top", F.lit((1 << 31) - 1)).alias("top"), F.coalesce("leaf", F.lit(False)).alias("leaf"))
    parts = stored(known.mapInPandas(_nodes, NODES), "shard-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = stored(parts.groupBy("key").agg(F.first("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums), "nodes")
    parents = nodes.select(F.col("key").alias("_parent"), F.col("conv_id").alias("parent_conv_id"))
    # Most nodes with a common parent lie right under the root: its conversation is sent along.
    root = nodes.where("depth = 0").select(F.col("conv_id").alias("parent_conv_id"))
    top = nodes.where("depth = 1").join(F.broadcast(root))
    deeper = nodes.where("depth > 1").join(parents, F.col("parent") == F.col("_parent")).drop("_parent")
    placed = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).unionByName(top).unionByName(deeper)
    ends = _end_digests(parts).withColumnRenamed("key", "_key")
    return placed.join(ends, F.col("key") == F.col("_key"), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
