"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of equally many words. Slot ``i`` goes to the source
in whose share of [0, 1) the fractional part of ``i`` times the golden ratio
falls, which spreads every source evenly over the mix. The documents of a
source, shuffled, form a stream of words that is cut into blocks of a slot's
size; the source's first slot takes its first block, and so on, starting again
when the stream is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareshift.llm.common import stored, with_running_start, words

GOLDEN = 0.6180339887498949
#: Words of a slot.
BLOCK_WORDS = 1024
#: Equal cells of [0, 1) by which slots find the source whose share they fall into.
CELLS = 4096
#: Consecutive slots that are ranked together.
SLOT_RUN = 1 << 16


def targets(sizes: DataFrame, cycle: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """(source, source_size, target, low, high) for each source.

    Sources in code-point order, NULL last, weigh as ``cycle`` says, repeating.
    They share the sum of all sizes by weight; none gets over ``most`` times its
    own size, and what exceeds that is shared among the others by weight. ``low``
    to ``high`` is the source's share of [0, 1). One row a source is handled
    together here, whatever the number of documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("place", place).withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in cycle]), F.col("place") % len(cycle)))
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(most))
    # Sources reach their caps in the order of cap to weight; the level of the others rises with each.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    earlier, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    filled = weighed.withColumn("level", level).withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
    total = F.greatest(F.sum("target").over(everything), F.lit(1.0))
    upto = F.sum("target").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select("source", "source_size", "target", ((upto - F.col("target")) / total).alias("low"), (upto / total).alias("high"))


def _needs(shares: DataFrame) -> DataFrame:
    """Adds what a source's target takes of its stream: whole passes, words of the last pass, blocks and slots."""
    size = F.greatest("source_size", F.lit(1))
    return (
        shares.withColumn("wanted", F.round("target").cast("long"))
        .withColumn("passes", F.floor(F.col("wanted") / size))
        .withColumn("rest", F.col("wanted") - F.col("passes") * F.col("source_size"))
        .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / BLOCK_WORDS))
    )


def schedule(shares: DataFrame) -> DataFrame:
    """The mix slot by slot: (slot, source, block, take), ``take`` being the words used of the block.

    The schedule gives each source its slots to within a few; slots beyond a
    source's target are left out, and missing ones close the mix.
    """
    needs = stored(_needs(shares), "targets")
    count = needs.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    slots = needs.sparkSession.range(count).select(F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1.0).alias("point"))
    slots = slots.withColumn("cell", F.floor(F.col("point") * CELLS))
    cells = needs.where("high > low").select("source", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"))
    placed = slots.join(cells, "cell").where("point >= low and point < high").select("slot", "source", F.floor(F.col("slot") / SLOT_RUN).alias("run"), F.lit(1).cast("long").alias("one"))
    ranked = with_running_start(placed, "source", "run", ["slot"], "one", "rank").select("slot", "source", "rank")
    got = ranked.groupBy("source").agg(F.count("*").alias("got"))
    missing = (
        needs.join(got.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("got", F.coalesce("got", F.lit(0).cast("long")))
        .where("got < slots")
        .select("source", F.explode(F.sequence("got", F.col("slots") - 1)).alias("rank"))
        .select((F.lit(count) + F.col("rank")).alias("slot"), "source", "rank")
    )
    used = needs.select(F.col("source").alias("_source"), "source_size", "passes", "rest", "blocks", "slots")
    filled = ranked.unionByName(missing).join(used, F.col("source").eqNullSafe(F.col("_source"))).where("rank < slots")
    block = F.col("rank") % F.col("blocks")
    last = F.floor(F.col("rank") / F.col("blocks")) == F.col("passes")
    end = F.when(last, F.col("rest")).otherwise(F.col("source_size"))
    return filled.select("slot", "source", block.alias("block"), F.least(F.lit(BLOCK_WORDS), end - block * BLOCK_WORDS).alias("take"))


def _streamed(docs: DataFrame, id_column: str, text_column: str, source_column: str, seed: int) -> DataFrame:
    """(id, source, mark, size, start): each document's place in its source's shuffled stream of words."""
    text = F.col(text_column)
    sizes = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.xxhash64(text).alias("mark"), F.size(words(text)).cast("long").alias("size")
    )
    shuffled = F.xxhash64(F.lit(seed), F.col("id"), F.col("mark"))
    sizes = stored(sizes.withColumn("shuffled", shuffled).withColumn("part", F.shiftrightunsigned("shuffled", 52)), "sizes")
    return with_running_start(sizes, "source", "part", ["shuffled", "id", "mark"], "size", "start").select("id", "source", "mark", "size", "start")


def _taken(streamed: DataFrame, shares: DataFrame) -> DataFrame:
    """One row per document with ``source_size``, ``target``, ``taken`` and ``slot``, the first slot that takes from it."""
    end = F.col("start") + F.col("size")
    spans = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))
    pieces = streamed.where("size > 0").withColumn("piece", F.explode(spans))
    slots = schedule(shares).withColumnRenamed("source", "_source")
    low = F.greatest(F.col("start") - F.col("piece") * BLOCK_WORDS, F.lit(0))
    high = F.least(end - F.col("piece") * BLOCK_WORDS, F.coalesce("take", F.lit(0)))
    joined = pieces.join(slots, (F.col("piece") == F.col("block")) & F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("n", F.greatest(high - low, F.lit(0)))
    columns = ["id", "source", "mark", "size", "start"]
    summed = joined.groupBy(*columns).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("taken"), F.min(F.when(F.col("n") > 0, F.col("slot"))).alias("slot"))
    empty = streamed.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"), F.lit(None).cast("long").alias("slot"))
    own = shares.select(F.col("source").alias("_source"), "source_size", "target")
    return summed.unionByName(empty).join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mixture(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 7) -> DataFrame:
    """One row per document: id, ``size`` (words), ``source_size``, ``target`` and ``taken`` (words the mix takes of it).

    The words taken of a source add up to its target, rounded, and repeats count
    each time; a document is taken as often as its source's stream passes it, at
    most three times. Same input and ``seed`` give the same mix. Defined
    results: a NULL or blank text has size 0 and is never taken; NULL is a
    source of its own; repeated rows each get a row; an empty table gives an
    empty result; other columns are ignored.
    """
    streamed = stored(_streamed(docs, id_column, text_column, source_column, seed), "stream")
    shares = stored(targets(streamed), "shares")
    return _taken(streamed, shares).select(F.col("id").alias(id_column), "size", "source_size", "target", "taken")


def mixed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 7) -> DataFrame:
    """The mix itself: ``docs`` with a row for each time a document is taken, and the columns ``mix_slot`` and ``mix_words``.

    ``mix_slot`` orders the documents by the slot that first takes them. Of a
    document taken in part the text keeps its first ``mix_words`` words, joined by
    blanks; all other texts are unchanged. Documents that the mix doesn't take are left out.
    Defined results: so are NULL and blank texts; a NULL source is a source of
    its own; what is taken of rows equal in id, text and source is given to one
    of them; an empty table gives an empty result.
    """
    streamed = stored(_streamed(docs, id_column, text_column, source_column, seed), "stream")
    shares = stored(targets(streamed), "shares")
    # Rows equal in id and text are alike, so what is taken of them may be spread over them in any way.
    taken = _taken(streamed, shares).where("taken > 0").groupBy("id", "mark", "source").agg(F.min("slot").alias("slot"), F.max("size").alias("size"), F.sum("taken").alias("taken")).hint("merge")
    keys = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("_id"), F.xxhash64(text_column).alias("_mark"), F.col(source_column).alias("_source"))
    keys = keys.dropDuplicates(["_id", "_mark", "_source"])
    both = keys.join(taken, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_mark") == F.col("mark")) & F.col("_source").eqNullSafe(F.col("source")))
    each = both.withColumn("time", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size")))))
    each = each.withColumn("mix_words", F.least("size", F.col("taken") - F.col("time") * F.col("size")))
    whole = F.col("row")[text_column]
    cut: Column = F.when(F.col("mix_words") == F.col("size"), whole).otherwise(F.array_join(F.slice(words(whole), F.lit(1), F.col("mix_words").cast("int")), " "))
    columns = [cut.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns if c not in ("mix_slot", "mix_words")]
    return each.select(*columns, F.col("slot").alias("mix_slot"), "mix_words")
