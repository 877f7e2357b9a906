"""Benchmark decontamination by spaced seeds.

A spaced seed hashes some of the words of a window and ignores the others, so
two windows match although words at the ignored places were changed. Seeds of
the benchmark are joined with those of the corpus, and around each hit the two
texts are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareshift.llm.common import stored

#: Places of a window that count (1) and that are ignored (0). Any two places are ignored together by some mask, and
#: however the words that may differ are spread over a compared stretch, some mask at some place of it misses them all.
MASKS = ("0010110101", "1000111100", "0101010110", "0111100010", "1101001001", "1010001011")
SPAN = len(MASKS[0])
#: Words that are compared at a time around a hit, and the share of them that must agree.
OVERLAP = 16
AGREEING = 0.8
#: Places on either side of a hit that a compared stretch can reach.
MARGIN = OVERLAP - 1
#: Words of a text that are worked on together.
BLOCK = 512
#: Benchmark seeds are sent to all tasks by their remainders; no more than so many exist.
REMAINDERS = 1 << 20


def _hashed_words(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits in lower case."""
    return F.transform(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def _places(texts: DataFrame, span: int) -> DataFrame:
    """(key, n, words, at, within): every place where ``span`` words of a text of ``n`` words begin.

    ``words`` holds the hashes of a block of the text with ``MARGIN`` words on
    either side (NULL before the text's start), ``within`` the place in it.
    """
    hashed = texts.select("key", _hashed_words(F.col("text")).alias("all"))
    # The outer form, as Spark would otherwise cut and hash each text once more to see whether it has blocks.
    starts = F.when(F.size("all") >= span, F.sequence(F.lit(0), F.size("all") - span, F.lit(BLOCK)))
    blocks = hashed.select("key", "all", F.explode_outer(starts).alias("start")).where("start is not null")
    first = F.concat(F.array_repeat(F.lit(None).cast("long"), MARGIN), F.slice("all", 1, BLOCK + span - 1 + MARGIN))
    words = F.when(F.col("start") == 0, first).otherwise(F.slice("all", F.greatest(F.lit(1), F.col("start") - MARGIN + 1), F.lit(BLOCK + span - 1 + 2 * MARGIN)))
    last = F.least(F.lit(BLOCK), F.size("all") - span + 1 - F.col("start")) - 1
    places = blocks.select("key", F.size("all").alias("n"), "start", words.alias("words"), last.alias("last"))
    places = places.select("key", "n", "start", "words", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("within"))
    return places.select("key", "n", "words", (F.col("start") + F.col("within")).alias("at"), "within")


def _word(place: int) -> Column:
    """The hash of the word so many places after a place's first."""
    return F.get("words", F.col("within") + MARGIN + place)


def _seeds(texts: DataFrame) -> DataFrame:
    """(key, n, words, at, within, seed): every seed of every place."""
    kept = [[i for i, c in enumerate(mask) if c == "1"] for mask in MASKS]
    seeds = [F.xxhash64(F.lit(number), *[_word(i) for i in places]) for number, places in enumerate(kept)]
    return _places(texts, SPAN).select("*", F.explode(F.array(*seeds)).alias("seed"))


def _with_context(seeds: DataFrame) -> DataFrame:
    around = F.slice("words", F.col("within") + 1, F.lit(SPAN + 2 * MARGIN))
    return seeds.select("key", "n", "at", "seed", around.alias("around"))


def _agrees(a: Column, b: Column, length: Column) -> Column:
    """Whether in some stretch of ``length`` words around the hit enough words agree."""
    equal = F.zip_with(a, b, lambda x, y: F.coalesce((x == y).cast("int"), F.lit(0)))
    starts = F.sequence(F.lit(0), SPAN + 2 * MARGIN - length)
    share = lambda flags, start: F.aggregate(F.slice(flags, start + 1, length), F.lit(0), lambda n, x: n + x) >= F.ceil(length * AGREEING)
    return F.get(F.transform(F.array(equal), lambda flags: F.exists(starts, lambda start: share(flags, start))), F.lit(0))


def _known(seeds: DataFrame, wanted: DataFrame) -> DataFrame:
    """``seeds`` whose remainders occur in ``wanted``: all that can match and few others."""
    for part in (F.col("seed"), F.shiftright("seed", 24)):
        remainder = F.pmod(part, F.lit(REMAINDERS)).alias("remainder")
        seeds = seeds.withColumn("remainder", remainder).join(F.broadcast(wanted.select(remainder).distinct()), "remainder", "left_semi")
    return seeds


def _short_items_found(texts: DataFrame, items: DataFrame) -> DataFrame:
    """(key, item): texts that hold an item of under ``SPAN`` words, word for word."""
    words = items.select(F.col("key").alias("item"), _hashed_words(F.col("text")).alias("wanted"))
    words = stored(words.withColumn("length", F.size("wanted")).where(F.col("length").between(1, SPAN - 1)).withColumn("seed", F.xxhash64("wanted")), "short-items")
    lengths = sorted(r["length"] for r in words.select("length").distinct().collect())
    here = lambda length: F.struct(F.lit(length).alias("length"), F.when(F.col("at") + length <= F.col("n"), F.xxhash64(F.array(*[_word(i) for i in range(length)]))).alias("seed"))
    runs = F.array(*[here(n) for n in lengths]) if lengths else F.array().cast("array<struct<length:int,seed:bigint>>")
    seeds = _places(texts if lengths else texts.limit(0), 1).select("key", "words", "within", F.explode(runs).alias("run")).select("key", "words", "within", "run.*")
    hits = _known(seeds, words).select("key", "length", "seed", F.slice("words", F.col("within") + MARGIN + 1, F.col("length")).alias("found"))
    return hits.join(words, ["length", "seed"]).where("found = wanted").select("key", "item")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(id, mark, items): the documents that hold a passage of the benchmark, with the items found in them.

    A passage is ``OVERLAP`` consecutive words of an item (all of a shorter one)
    of which four in five stand at the same places in the document; items of
    under ``SPAN`` words must stand there word for word. ``mark`` is the hash of
    the document's text. Defined results: items without words are never found;
    NULL texts hold nothing; rows equal in id and text share a row; an empty
    table gives an empty result.
    """
    items = benchmark.select(F.col(item_column).alias("key"), F.col(item_text_column).alias("text"))
    wanted = stored(_with_context(_seeds(items)).select(F.col("key").alias("item"), F.col("n").alias("length"), "seed", F.col("around").alias("wanted")), "benchmark-seeds")
    texts = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("mark")).alias("key"), F.col(text_column).alias("text"))
    hits = _with_context(_known(_seeds(texts), wanted)).join(wanted, "seed")
    found = hits.where(_agrees(F.col("around"), F.col("wanted"), F.least("length", F.lit(OVERLAP)))).select("key", "item")
    found = found.unionByName(_short_items_found(texts, items))
    return found.groupBy("key.id", "key.mark").agg(F.sort_array(F.collect_set("item")).alias("items"))


def decontaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark.

    Defined results: documents with NULL or empty text stay, rows equal in id
    and text go or stay together, and an empty benchmark removes nothing.
    """
    found = stored(contaminated(docs, benchmark, id_column, text_column).select(F.col("id").alias("_id"), F.col("mark").alias("_mark")), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("mark"))
    return rows.join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), "left_anti").select("row.*")
