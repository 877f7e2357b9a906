"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareshift.llm.common import stored


def _towards_least(pairs: DataFrame) -> DataFrame:
    """Each node's neighbours paired with the least node among the node and them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    return pairs.join(least, pairs["a"] == least["node"]).select("a", "b", "least")


def _contract(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step; ``links`` holds pairs (a, b) with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    starred = _towards_least(large)
    down = starred.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return down.unionByName(starred.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b); a component's name is its least node.

    Nodes are numbers. Repeated links and links of a node to itself do no harm.
    The links stay distributed; each pass is written to the shared work folder,
    and the number of passes grows with the logarithm of the number of nodes.
    Without links the result is empty.
    """
    current = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        count, mark = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if count == 0 or (count, mark) == state:
            break
        state = (count, mark)
        current = stored(_contract(current), "links")
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
