"""Document quality: fixed rules and robust outlier detection per language and source.

Each text is summed up in a few counts. Documents that pass the fixed rules are
then compared with the bulk of their language and source: a minimum-covariance-
determinant estimate (centre and scatter of the half of the documents that lie
closest together) gives each a Mahalanobis distance, and those far outside are
rejected. Odd documents can't shape the estimate while they are the minority.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareshift.llm.common import BLANKS, same, stored, words

#: Transformed statistics, and the least spread each is taken to have (counts of clean texts are often all zero).
FEATURES = {"word_length": 0.10, "symbols": 0.05, "repeated_lines": 0.10, "repeated_words": 0.10, "capitals": 0.05}
#: Share of a group's documents that the estimate rests on.
CORE = 0.5
#: Concentration steps after the first estimate from medians and median deviations.
STEPS = 3
#: Sources with fewer documents of a language are judged together.
LEAST_ROWS = 40
#: Median of the chi-squared distribution with as many degrees of freedom as there are features.
CHI2_MEDIAN = 4.351
#: Squared distance beyond which a document is rejected; a normal bulk reaches it about once in a million documents.
CUTOFF = 36.0


def _total(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def text_statistics(docs: DataFrame, text_column: str = "text", groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """One row per document: ``row`` (all its columns), ``language``, ``source`` and the counts of its text.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_capitals`` and ``n_letters``. ``n_repeat_words``
    counts the words inside three-word windows that occur twice or more in the
    text. Windows are compared by 64-bit hashes, sorted with their positions,
    so the work on a long text grows with its length.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(groups[0]).alias("language"), F.col(groups[1]).alias("source"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    counted = rows.withColumn("words", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)))
    n = F.size("words")
    window = lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at"))
    counted = counted.withColumn("windows", F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window))))
    # Of sorted windows, those equal to a neighbour occur twice or more; beyond either end the comparison is NULL.
    beside = lambda x, i: F.coalesce(F.get("windows", i)["hash"] == x["hash"], F.lit(False))
    repeated = F.filter("windows", lambda x, i: beside(x, i - 1) | beside(x, i + 1))
    counted = counted.withColumn("repeated", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    following = F.concat(F.slice("repeated", 2, F.greatest(F.size("repeated"), F.lit(1))), F.array(F.lit(2**31 - 1)))
    covered = F.aggregate(F.zip_with("repeated", following, lambda a, b: F.least(b - a, F.lit(3))), F.lit(0).cast("long"), lambda total, x: total + x)
    counted = counted.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    without = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("long")
    return counted.select(
        "row",
        "language",
        "source",
        n.cast("long").alias("n_words"),
        without(BLANKS).alias("word_chars"),
        (F.length("text") - without(r"[#*$%&|<>]+")).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("repeated") > 0, covered).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
        (F.length("text") - without(r"\p{Lu}+")).alias("n_capitals"),
        (F.length("text") - without(r"\p{L}+")).alias("n_letters"),
    ).withColumn("base_failed", base_failed())


def base_failed() -> Column:
    """The fixed rules: under 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _features() -> dict[str, Column]:
    per = lambda count, of: F.col(count) / F.greatest(F.col(of), F.lit(1))
    return {
        "word_length": F.log(F.greatest(per("word_chars", "n_words"), F.lit(1.0))),
        "symbols": F.sqrt(per("n_symbols", "word_chars")),
        "repeated_lines": F.sqrt(per("n_dup_lines", "n_words")),
        "repeated_words": F.sqrt(per("n_repeat_words", "n_words")),
        "capitals": F.sqrt(per("n_capitals", "n_letters")),
    }


def _distance(row: dict[str, Column], centre: dict[str, Column], lower: list[list[Column]]) -> Column:
    """Squared Mahalanobis distance, by forward substitution with the scatter's Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = row[name] - centre[name]
        for j in range(i):
            rest = rest - lower[i][j] * solved[j]
        solved.append(rest / lower[i][i])
    return _total([x * x for x in solved])


def _factor(estimates: DataFrame) -> DataFrame:
    """Adds the Cholesky factor ``l_i_j`` of the scatter ``s_i_j``."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"s_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            estimates = estimates.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return estimates


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    lower = [[F.col(f"l_{i}_{j}") for j in range(i + 1)] for i in range(len(FEATURES))]
    centre = {name: F.col(f"c_{name}") for name in FEATURES}
    distance = _distance({name: F.col(name) for name in FEATURES}, centre, lower)
    return rows.join(estimates, "group").withColumn("distance", distance)


def _estimate(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """One concentration step: centre and scatter of each group's core, by the distances of the last estimate."""
    names = list(FEATURES)
    measured = _with_distance(rows, estimates).select("group", *names, "distance")
    # A row per group: stored, its size is known, so Spark sends it to all tasks and no group's rows meet in one.
    limits = stored(measured.groupBy("group").agg(F.percentile_approx("distance", F.lit(CORE), F.lit(1000)).alias("limit")), "limits")
    core = measured.join(limits, "group").where("distance <= limit")
    scatter = [
        (F.covar_pop(names[i], names[j]) + (F.lit(FEATURES[names[i]] ** 2) if i == j else F.lit(0.0))).alias(f"s_{i}_{j}")
        for i in range(len(names))
        for j in range(i + 1)
    ]
    return stored(_factor(core.groupBy("group").agg(*[F.avg(n).alias(f"c_{n}") for n in names], *scatter)), "scatter")


def _first_estimate(rows: DataFrame) -> DataFrame:
    """Medians as the centre and median absolute deviations as a diagonal scatter."""
    names = list(FEATURES)
    median = lambda value, name: F.percentile_approx(value, F.lit(0.5), F.lit(1000)).alias(name)
    centres = stored(rows.groupBy("group").agg(*[median(F.col(n), f"c_{n}") for n in names]), "centres")
    away = rows.join(centres, "group").groupBy("group").agg(*[median(F.abs(F.col(n) - F.col(f"c_{n}")), n) for n in names])
    # A normal bulk's standard deviation is 1.4826 times its median absolute deviation.
    spread = lambda n: F.greatest(1.4826 * F.col(n), F.lit(FEATURES[n]))
    lower = [(spread(names[i]) if i == j else F.lit(0.0)).alias(f"l_{i}_{j}") for i in range(len(names)) for j in range(i + 1)]
    return stored(away.join(centres, "group").select("group", *[f"c_{n}" for n in names], *lower), "scatter")


def _group(source: Column) -> Column:
    """Text that names a document's language and source (NULL unlike any text)."""
    return F.to_json(F.struct("language", source.alias("source")), {"ignoreNullFields": "false"})


def estimates(statistics: DataFrame) -> DataFrame:
    """Centre, scatter factor and distance scale for each language and source, as (``own``, ``estimate``).

    Sources with few documents of a language share one estimate, however few
    they are together: the least spreads of ``FEATURES`` keep it sound.
    ``statistics`` is read several times and should be a stored table.
    """
    rows = statistics.where(~F.col("base_failed")).select(_group(F.col("source")).alias("own"), "language", "source", *[c.alias(n) for n, c in _features().items()])
    sizes = rows.groupBy("own", "language", "source").count()
    pooled = F.when(F.col("count") >= LEAST_ROWS, F.col("own")).otherwise(F.concat(F.lit("pooled "), _group(F.lit(None).cast("string"))))
    named = stored(sizes.select("own", pooled.alias("group")), "groups")
    rows = rows.drop("language", "source").join(named, "own").drop("own")
    found = _first_estimate(rows)
    for _ in range(STEPS):
        found = _estimate(rows, found)
    # The core's scatter is too small for the whole group: distances are scaled to the median of a normal bulk.
    scale = _with_distance(rows, found).groupBy("group").agg(F.percentile_approx("distance", F.lit(0.5), F.lit(1000)).alias("median"))
    return stored(found.join(scale, "group").join(named, "group").select("own", F.struct(*found.columns[1:], "median").alias("estimate")), "scatter")


def _judge(statistics: DataFrame, found: DataFrame) -> DataFrame:
    """Adds ``distance`` (NULL where the fixed rules fail) and ``kept``."""
    rows = statistics.withColumn("own", _group(F.col("source"))).join(found, "own", "left").drop("own")
    lower = [[F.col(f"estimate.l_{i}_{j}") for j in range(i + 1)] for i in range(len(FEATURES))]
    centre = {n: F.col(f"estimate.c_{n}") for n in FEATURES}
    scaled = _distance(_features(), centre, lower) / F.greatest(F.col("estimate.median") / CHI2_MEDIAN, F.lit(1.0))
    rows = rows.withColumn("distance", F.when(~F.col("base_failed"), scaled)).drop("estimate")
    return rows.withColumn("kept", ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= CUTOFF))


def judged(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """One row per document: its id, the counts of its text, ``base_failed``, ``distance`` and ``kept``.

    ``kept`` is false if the fixed rules fail or the distance exceeds
    ``CUTOFF``. Defined results: a NULL text has no words and fails; NULL
    languages and sources are groups of their own; the only document of a
    language is its own centre and passes; repeated rows each get a row; an
    empty table gives an empty result; other columns are ignored.
    """
    statistics = text_statistics(docs, text_column, groups)
    statistics = stored(statistics.select(F.col("row")[id_column].alias("id"), *statistics.columns[1:]), "quality")
    return _judge(statistics, estimates(statistics)).drop("language", "source").withColumnRenamed("id", id_column)


def accepted(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with all their columns.

    Rows equal in id, text, language and source are alike and share a verdict.
    """
    key = lambda language, source, row: [row[id_column].alias("id"), F.xxhash64(row[text_column]).alias("mark"), F.col(language).alias("language"), F.col(source).alias("source")]
    statistics = text_statistics(docs, text_column, groups)
    statistics = stored(statistics.select(*key("language", "source", F.col("row")), *statistics.columns[3:]), "quality")
    rejected = stored(_judge(statistics, estimates(statistics)).where("not kept").select("id", "mark", "language", "source").distinct(), "rejected")
    rows = docs.select(F.struct("*").alias("row")).select("row", *key(f"row.{groups[0]}", f"row.{groups[1]}", F.col("row")))
    # Verdicts grow with the corpus, so they are merged with the texts, never broadcast.
    return rows.join(rejected.hint("merge"), same(rows, rejected, ["id", "mark", "language", "source"]), "left_anti").select("row.*")
