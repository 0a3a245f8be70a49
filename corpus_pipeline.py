"""Prepare a document collection for training: filter, deduplicate, decontaminate, mix, tokenize.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and
works on everything the step before it kept; all but the last return the columns
of ``documents``. ``run`` applies them to the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riffle.llm import decontamination, mixing, quality_rules, shingle_join, token_files
from riffle.llm.store import stored
from riffle.session import fresh_dir
from riffle.sources.tables import load


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return shingle_join.keep_one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, load(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and sample documents so that the sources meet their target weights."""
    return mixing.mix(docs)


def token_table(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids of the mixture to files; each document's place and codes in them."""
    path = fresh_dir(spark, "corpus-tokens")
    token_files.write_token_table(docs, path)
    return token_files.read_token_table(spark, path)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("source mixture", mixed_sources),
    ("token files", token_table),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; every result is stored before the next stage reads it."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
