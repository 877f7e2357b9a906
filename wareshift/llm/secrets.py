"""Secret scans over a trigram index.

From each rule's expression follows which three-character strings a text must
hold to match: all of a clause's, for one alternative of every clause. An index
lists the texts that hold each needed trigram; intersecting its postings leaves
few candidates, and only these are searched with the expression. Rules without
mandatory trigrams search every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareshift.llm.common import stored

#: Alternatives that a run of characters may have before it is split.
MOST_STRINGS = 64
#: Lengths summed up together for the positions of matches.
RUN = 128


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more are secrets of this ``kind``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    # A run too short from its start on is too short from any later character too, so length can be part of these expressions.
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)


def _strings(node: tuple) -> set[str] | None:
    """All lower-cased strings that a parsed node matches, or None if there are too many."""
    op, value = node
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.IN:
        if any(o is not ops.LITERAL for o, _ in value):
            return None
        return {chr(v).lower() for _, v in value}
    if op is ops.SUBPATTERN:
        return _joined(value[3])
    if op is ops.BRANCH:
        found = [_joined(x) for x in value[1]]
        return None if None in found else set().union(*found)
    if op is ops.MAX_REPEAT and value[:2] == (0, 1):
        found = _joined(value[2])
        return None if found is None else found | {""}
    return None


def _joined(sequence) -> set[str] | None:
    strings = {""}
    for node in sequence:
        found = _strings(node)
        if found is None or len(strings) * len(found) > MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in found}
    return strings


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Clauses that all hold for a matching text, each a list of alternatives, each a list of trigrams that occur together.

    Trigrams are in lower case and looked up in lower-cased texts.
    """
    clauses, run = [], {""}

    def close(strings: set[str]) -> None:
        if all(len(s) >= 3 for s in strings):
            options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            # An alternative that demands more than another one adds nothing.
            clauses.append(sorted(sorted(o) for o in options if not any(other < o for other in options)))

    for node in _parser.parse(pattern):
        found = _strings(node)
        if found is not None and len(run) * len(found) <= MOST_STRINGS:
            run = {a + b for a in run for b in found}
            continue
        close(run)
        run = found if found is not None else {""}
    close(run)
    return clauses


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: (key, trigram) for every needed trigram in a text; ``texts`` has ``key`` and ``text``."""
    lower = texts.select("key", F.lower("text").alias("lower"))
    found = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(F.col("lower"), t))
    return lower.select("key", F.explode(found).alias("trigram"))


def candidates(texts: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """(key, kinds): the rules whose trigram queries a text satisfies. Texts that share a key share the union of theirs."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    wanted = [(kind, c, o, trigram, len(option)) for kind, query in queries.items() for c, clause in enumerate(query) for o, option in enumerate(clause) for trigram in option]
    needed = texts.sparkSession.createDataFrame(wanted, "kind string, clause int, option int, trigram string, together long")
    clauses = F.create_map(*[F.lit(x) for kind, query in queries.items() for x in (kind, len(query))])
    listed = postings(texts, sorted({w[3] for w in wanted})).join(F.broadcast(needed), "trigram")
    options = listed.groupBy("key", "kind", "clause", "option", "together").agg(F.countDistinct("trigram").alias("n")).where("n = together")
    kinds = options.groupBy("key", "kind").agg(F.countDistinct("clause").alias("n")).where(F.col("n") == clauses[F.col("kind")])
    return kinds.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before(lengths: Column) -> Column:
    """For each length the sum of those before it, summed in runs so that many matches stay cheap."""
    total = lambda x: F.aggregate(x, F.lit(0), lambda a, b: a + b)
    run_of = lambda at: F.floor(at / RUN).cast("int")
    runs = F.transform(F.sequence(F.lit(0), run_of(F.size(lengths))), lambda i: total(F.slice(lengths, i * RUN + 1, F.lit(RUN))))
    starts = lambda sums: F.transform(sums, lambda _, i: total(F.slice(sums, F.lit(1), i)))
    before = lambda start: F.transform(lengths, lambda _, at: F.get(start, run_of(at)) + total(F.slice(lengths, run_of(at) * RUN + 1, at % RUN)))
    return _let(runs, lambda sums: _let(starts(sums), before))


def spans(text: Column, rule: SecretRule, place: int) -> Column:
    """Array of (start, place, end) of the rule's leftmost non-overlapping matches, in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    matches, values = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    between = F.split(text, rule.pattern, -1)
    lengths = F.struct(*[F.transform(x, lambda s: F.length(s)).alias(n) for n, x in (("gap", between), ("match", matches), ("value", values))])

    def placed(found: Column) -> Column:
        gaps, sizes, kept = found["gap"], found["match"], found["value"]
        both = F.zip_with(F.slice(gaps, F.lit(1), F.size(sizes)), sizes, lambda a, b: a + b)
        span = lambda before, i: F.struct(
            (before + F.get(gaps, i)).alias("start"), F.lit(place).alias("place"), (before + F.get(gaps, i) + F.get(sizes, i)).alias("end"), F.get(kept, i).alias("size")
        )
        every = F.transform(_let(both, _before), span)
        return F.transform(F.filter(every, lambda x: x["size"] >= rule.least), lambda x: F.struct(x["start"], x["place"], x["end"]))

    empty = F.array().cast("array<struct<start:int,place:int,end:int>>")
    return F.coalesce(F.when(text.rlike(rule.pattern), _let(lengths, placed)), empty)


def found_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id and ``secrets``, an array of (start, place, end) by start, then rule.

    ``place`` is the rule's position in ``rules``. Matches of different rules may
    overlap. Defined results: a NULL or empty text has no secrets; repeated rows
    each get a row; an empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    everywhere = {r.kind for r in rules if not trigram_query(r.pattern)}
    chosen = stored(candidates(texts, tuple(r for r in rules if r.kind not in everywhere)), "candidates")
    joined = texts.join(chosen, "key", "left")
    each = [
        spans(F.col("text"), rule, i) if rule.kind in everywhere else F.when(F.array_contains("kinds", rule.kind), spans(F.col("text"), rule, i))
        for i, rule in enumerate(rules)
    ]
    empty = F.array().cast("array<struct<start:int,place:int,end:int>>")
    return joined.select(F.col("id").alias(id_column), F.sort_array(F.concat(*[F.coalesce(e, empty) for e in each])).alias("secrets"))


def as_text(secrets: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(kinds, s["place"]), s["start"], s["end"])), ",")
