"""The corpus operators applied to a folder of tables (``documents``, ``pages``, ``benchmark``, ``embeddings``).

Each query takes ``(spark, root)``, works on whole tables and returns one row
per document, page or vector unless its docstring says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.llm import decontaminate, langid, lines, mix, quality, secrets, simhash, tokens, urls, vectorcodes, warc
from wareshift.llm.urls import UrlRule
from wareshift.session import read_table

#: Sites that are always allowed or blocked, and words that block any other URL.
URL_RULES = [
    UrlRule("org/", "allow", site=True),
    UrlRule("example.org/es/", "block", site=True),
    UrlRule("example.org/en/1", "block", site=True),
    UrlRule("com/fr/", "allow", site=True),
    UrlRule("com/de/", "block", site=True),
    *[UrlRule(f"^{word}^", "block") for word in ("ads", "adult", "bet", "bets", "casino", "lottery", "pills", "poker", "porn", "track", "tracking", "xxx")],
]


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting site rule and verdict of every page's URL."""
    return urls.judged_urls(read_table(spark, root, "pages"), URL_RULES)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the documents, chosen by id, are held out from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1)
    model = langid.fit(docs.where(~F.col("held_out")))
    found = langid.identified(docs.select(F.struct("doc_id", "held_out").alias("doc"), "text"), model, "doc")
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources to target weights takes of every document."""
    return mix.mixture(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document; ``base_sha256`` digests those of the first three kinds."""
    found = secrets.found_secrets(read_table(spark, root, "documents"))
    of = lambda place: F.size(F.filter("secrets", lambda s: s["place"] == place)).cast("long")
    base = F.filter("secrets", lambda s: s["place"] < 3)
    return found.select(
        "doc_id",
        of(0).alias("n_assign"),
        of(1).alias("n_access"),
        of(2).alias("n_hex"),
        F.sha2(secrets.as_text(base), 256).alias("base_sha256"),
        secrets.as_text(F.col("secrets")).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages that occurred before, with its number of removed lines."""
    return lines.without_repeats(read_table(spark, root, "documents"), removed="removed_lines")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, by the word-end vocabulary in the folder ``TOKENIZER_DIR``."""
    return tokens.token_counts(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold a benchmark passage, each with the benchmark items found in it."""
    found = decontaminate.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "items")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back, pages with equal content as revisits of one."""
    return warc.archived_pages(read_table(spark, root, "pages"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document, whether it fails the fixed rules and whether it is kept."""
    return quality.judged(read_table(spark, root, "documents"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes and errors of all embeddings, compressed by codebooks learnt from them."""
    return vectorcodes.compressed_vectors(read_table(spark, root, "embeddings"))
