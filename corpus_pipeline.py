"""Prepares a corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``root`` is a folder of corpus
tables, and works on all documents that the stage before it kept. ``run``
applies all stages to the ``documents`` table and writes each result as
Parquet, so that a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wareshift.llm import decontaminate, lines, mix, quality, simhash
from wareshift.llm.common import stored
from wareshift.session import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that fail the fixed rules or lie far from the bulk of their language and source."""
    return quality.accepted(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes passages that occurred before; documents of which nothing is left go."""
    return lines.without_repeats(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of the ``benchmark`` table."""
    return decontaminate.decontaminated(docs, read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix of all sources to target weights: a row for each time a document is taken."""
    return mix.mixed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The mixed corpus that all stages leave of the ``documents`` table.

    Documents with a NULL or empty text go with the first stage, as they have
    too few words; an empty table gives an empty corpus.
    """
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
