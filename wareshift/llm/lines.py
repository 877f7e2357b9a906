"""Removal of repeated passages by content-defined chunks of lines.

Texts are cut into lines at line feeds and punctuation, whatever stands before.
A rolling hash over the hashes of neighbouring lines chooses where chunks begin:
wherever it is the least of ``WINDOW`` in a row, and at long lines. The choice
depends on the lines alone, so a passage is cut alike wherever it stands. Chunks that begin like one
of an earlier document are laid beside that document, and the lines around are
compared byte by byte: runs of equal lines go if they are long enough.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareshift.llm.common import stored

#: Where lines end: at a line feed and after punctuation (the groups), with the blank lines that follow. Wide punctuation needs no blank.
ENDS = r"(?:([.!?,;:]) |\n|([。！？，；]))\n*"
#: The same places, as found between two characters.
BETWEEN = r"(?<=\n|[.!?,;:] |[。！？，；])(?!\n)"
#: Put where lines end, as texts are cut much faster at a single character.
CUT = "\x01"
#: A chunk begins in every ``WINDOW`` neighbouring places, and wherever two lines have ``LONG`` characters.
WINDOW = 4
LONG = 120
#: Lines that are compared beyond the chunks that match; equal lines further off hold a chunk of their own.
REACH = WINDOW + 1
#: Characters that a passage must have to be removed, unless the caller says otherwise.
LEAST = 150
#: The lines of a much-repeated document are sent out in so many copies, to spread those that ask for them.
COPIES = 16
#: Documents that hold earlier passages are first told by a remainder; no more than so many exist.
REMAINDERS = 1 << 20


def _lines(text: Column, bare: bool = False) -> Column:
    """The lines of a text; joined they give the text again, unless they are ``bare`` of what parts them."""
    text = F.coalesce(text, F.lit(""))
    cut = F.split(F.regexp_replace(text, ENDS, ("$1$2" if bare else "$0") + CUT), CUT)
    slow = F.split(text, BETWEEN)
    return F.when(F.contains(text, F.lit(CUT)), F.transform(slow, lambda line: F.regexp_replace(line, r" ?\n*\z", "")) if bare else slow).otherwise(cut)


def _mark(id_column: str, text_column: str) -> Column:
    """A number for a document. Should two documents share it, the comparison of their lines tells them apart."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def _chunks(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(key, id, mark, line) for every chunk: hash of its first two lines, document and number of its first line."""
    lines = _lines(F.col(text_column), bare=True)
    rows = docs.select(F.col(id_column).alias("id"), _mark(id_column, text_column).alias("mark"), lines.alias("lines"))
    rows = rows.select("id", "mark", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"), F.transform("lines", F.length).alias("sizes"))
    rolling = F.zip_with("hashes", F.slice("hashes", 2, F.size("hashes")), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    rows = rows.select("id", "mark", "sizes", rolling.alias("keys"))
    # The outer form, as Spark would otherwise cut and hash each text once more to see whether it has lines.
    rows = rows.select("id", "mark", "sizes", "keys", F.posexplode_outer("keys").alias("line", "key"))
    size = lambda i: F.get("sizes", F.col("line") + i)
    least = lambda i: F.coalesce(F.col("key") <= F.get("keys", F.col("line") + i), F.lit(True))
    begins = size(0) + size(1) >= LONG
    for before in range(WINDOW):
        around = [least(i) for i in range(-before, WINDOW - before) if i]
        begins = begins | reduce(Column.__and__, around)
    return rows.where(F.col("key").isNotNull() & begins).select("key", "id", "mark", "line")


def _matches(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(mark, at, origin, start, n, copy): lines of a document that may equal ``n`` lines of an earlier one from ``start``.

    Chunks are counted by their hashes. Joined tables grow with the corpus, so
    they are merged, never broadcast.
    """
    chunks = stored(_chunks(docs, id_column, text_column), "chunks")
    repeated = chunks.groupBy("key").agg(F.count("*").alias("count"), F.min("id").alias("least")).where("count > 1").drop("count")
    again = stored(chunks.join(repeated.hint("merge"), "key"), "repeated-chunks")
    first = again.where("id <=> least").groupBy("key").agg(F.min(F.struct("mark", "line")).alias("first"))
    later = again.join(first.select("key", F.col("first.mark").alias("origin"), F.col("first.line").alias("first")).hint("merge"), "key")
    # Chunks of one passage lie equally far from those of the earlier one.
    beside = later.where("mark != origin or line != first").groupBy("mark", "origin", (F.col("line") - F.col("first")).alias("shift"))
    beside = beside.agg(F.min("first").alias("low"), F.max("first").alias("high"))
    start = F.greatest(F.lit(0), -F.col("shift"), F.col("low") - REACH)
    found = beside.select("mark", (start + F.col("shift")).alias("at"), "origin", start.alias("start"), (F.col("high") + 2 + REACH - start).alias("n"), F.pmod("mark", F.lit(COPIES)).alias("copy"))
    return stored(found, "matches")


def _earlier_lines(docs: DataFrame, matches: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(origin, start, n, copy, lines): the bare lines that ``matches`` ask for."""
    wanted = matches.groupBy("origin", "start", "n").agg(F.collect_set("copy").alias("copies"))
    wanted = wanted.groupBy("origin").agg(F.collect_list(F.struct("start", "n", "copies")).alias("wanted"))
    remainder = lambda c: F.pmod(F.col(c), F.lit(REMAINDERS)).alias("remainder")
    texts = docs.select(_mark(id_column, text_column).alias("mark"), F.col(text_column).alias("text")).withColumn("remainder", remainder("mark"))
    texts = texts.join(F.broadcast(matches.select(remainder("origin")).distinct()), "remainder", "left_semi")
    found = texts.join(wanted.hint("merge"), F.col("mark") == F.col("origin")).select("origin", "wanted", _lines(F.col("text"), bare=True).alias("lines"))
    found = found.select("origin", "lines", F.explode("wanted").alias("part"))
    found = found.select("origin", "part", F.slice("lines", F.col("part.start") + 1, F.col("part.n")).alias("lines"))
    return found.select("origin", "part.start", "part.n", F.explode("part.copies").alias("copy"), "lines")


def _equal_runs(lines: Column, beside: Column, least: int) -> Column:
    """(first, end) of every run of two lines or more that has ``least`` characters and equals its place in ``beside`` but for blanks at line ends."""
    state = lambda runs, first, size: F.struct(runs.alias("runs"), first.alias("first"), size.alias("size"))
    none = F.array().cast("array<struct<first:int,end:int>>")
    closed = lambda s, at: F.when((s["size"] >= least) & (at - s["first"] > 1), F.concat(s["runs"], F.array(F.struct(s["first"].alias("first"), at.alias("end"))))).otherwise(s["runs"])

    def step(s: Column, i: Column) -> Column:
        line, earlier = F.get(lines, beside["at"] + i), F.get(beside["lines"], i)
        rest = F.substring(line, F.length(earlier) + 1, F.length(line))
        equal = F.startswith(line, earlier) & (F.trim(F.replace(rest, F.lit("\n"), F.lit(""))) == "")
        return F.when(equal, state(s["runs"], s["first"], s["size"] + F.length(line))).otherwise(state(closed(s, beside["at"] + i), beside["at"] + i + 1, F.lit(0)))

    return F.aggregate(F.sequence(F.lit(0), F.size(beside["lines"]) - 1), state(none, beside["at"], F.lit(0)), step, lambda s: closed(s, beside["at"] + F.size(beside["lines"])))


def _joined(runs: Column) -> Column:
    """``runs`` in order, those that overlap or touch as one."""
    last = lambda found: F.get(found, F.size(found) - 1)
    longer = lambda found, r: F.concat(F.slice(found, 1, F.size(found) - 1), F.array(F.struct(last(found)["first"].alias("first"), F.greatest(last(found)["end"], r["end"]).alias("end"))))
    step = lambda found, r: F.when(F.coalesce(r["first"] <= last(found)["end"], F.lit(False)), longer(found, r)).otherwise(F.concat(found, F.array(r)))
    return F.aggregate(F.sort_array(runs), F.array().cast("array<struct<first:int,end:int>>"), step)


def _without(lines: Column, runs: Column) -> Column:
    """The text of ``lines`` without ``runs``; a line cut short by one ends there."""
    start = lambda k: F.coalesce(F.get(runs, k - 1)["end"], F.lit(0))
    end = lambda k: F.coalesce(F.get(runs, k)["first"], F.size(lines))
    part = lambda k: F.array_join(F.slice(lines, start(k) + 1, end(k) - start(k)), "")
    closed = lambda text, k: F.when((k < F.size(runs)) & text.rlike(r"[^\n]\z"), F.concat(F.rtrim(text), F.lit("\n"))).otherwise(text)
    return F.array_join(F.transform(F.transform(F.sequence(F.lit(0), F.size(runs)), part), closed), "")


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", removed: str | None = None, least: int = LEAST) -> DataFrame:
    """``docs`` without repeated passages of two lines or more; documents of which nothing is left are dropped.

    A passage goes where one earlier document holds all of it; that with the
    least id is the first, NULL last. With ``removed`` given, a column of
    that name counts the lines taken out, and emptied documents stay. Defined
    results: rows equal in id and text count as one document and are treated
    alike; single lines and passages of under ``least`` characters stay even if
    they repeat; NULL and empty texts are unchanged; an empty table gives an
    empty result.
    """
    matches = _matches(docs, id_column, text_column)
    earlier = _earlier_lines(docs, matches, id_column, text_column)
    beside = matches.join(earlier.hint("merge"), ["origin", "start", "n", "copy"]).groupBy("mark").agg(F.collect_list(F.struct("at", "lines")).alias("beside"))
    rows = docs.select(F.struct("*").alias("row"), _mark(id_column, text_column).alias("_of"))
    rows = rows.join(beside.hint("merge"), F.col("_of") == F.col("mark"), "left")
    rows = rows.select("row", "beside", F.when(F.col("beside").isNotNull(), _lines(F.col("row")[text_column])).alias("lines"))
    runs = _joined(F.flatten(F.transform("beside", lambda b: _equal_runs(F.col("lines"), b, least))))
    # Exploded, in the outer form, as Spark would otherwise work out runs and texts once more for a filter.
    rows = rows.select("row", "lines", F.explode_outer(F.array(runs)).alias("runs"))
    text = F.when(F.size("runs") > 0, _without(F.col("lines"), F.col("runs"))).otherwise(F.col("row")[text_column])
    left = F.array(F.struct(text.alias("text")))
    if not removed:
        left = F.filter(left, lambda x: F.coalesce(F.size("runs") <= 0, F.lit(True)) | x["text"].rlike(r"[^ \r\n]"))
    rows = rows.select("row", "runs", F.explode_outer(left).alias("left")).where("left is not null")
    columns = [F.col("left.text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns if c != removed]
    if removed:
        count = F.aggregate("runs", F.lit(0), lambda n, r: n + r["end"] - r["first"])
        columns.append(F.coalesce(count, F.lit(0)).cast("long").alias(removed))
    return rows.select(*columns)
