"""The corpus operators over whole tables: each function takes a session and
the folder that holds ``<table>.parquet`` and returns one row per document,
page or match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm import (
    decontamination,
    divergence,
    infilling,
    licenses,
    line_dedup,
    mixing,
    page_text,
    quality_rules,
    secrets,
    sharding,
    shingle_join,
    token_files,
)
from riffle.llm.store import stored
from riffle.llm.text import word_count
from riffle.llm.token_counts import count_tokens
from riffle.session import fresh_dir
from riffle.sources.tables import load


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the rule verdict of every document."""
    scored = quality_rules.score_quality(load(spark, tables_dir, "documents").select("doc_id", "text"))
    m = F.col("measures")
    return scored.select(
        F.col("row.doc_id").alias("doc_id"),
        m["n_words"].alias("n_words"),
        m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"),
        F.arrays_overlap("failed", F.array(F.lit("too_few_words"), F.lit("repeated_phrases"))).alias("base_failed"),
        "kept",
        "failed",
    )


def token_counts(spark: SparkSession, tables_dir: str, context: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``context`` tokens."""
    counted = count_tokens(load(spark, tables_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > context)


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files and report each document from what the files hold."""
    path = fresh_dir(spark, "tokens")
    token_files.write_token_table(load(spark, tables_dir, "documents"), path)
    return token_files.with_checksums(token_files.read_token_table(spark, path))


def source_mixture(spark: SparkSession, tables_dir: str, seed: int = 11) -> DataFrame:
    """How many words of each document a mixture takes whose sources weigh 5, 2, 1, 5, ...

    The mixture holds one and a half times all words, and no source more than twice.
    """
    docs = load(spark, tables_dir, "documents")
    rows = stored(
        docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), mixing.draw(seed).alias("u")
        ),
        "mixture",
    )
    plan = mixing.copies_per_source(rows, mixing.source_targets(rows), rows.count())
    mixed = mixing.with_copies(rows, plan)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def balanced_shards(spark: SparkSession, tables_dir: str, n_shards: int = 40) -> DataFrame:
    """The shard and slot of every document; shards hold equal row counts and the same mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        load(spark, tables_dir, "documents").select(
            "doc_id",
            "source",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ),
        "shards",
    )
    placed = sharding.assign_shards(rows, n_shards)
    return placed.select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row.source",
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and the place of each span."""
    found = secrets.find_secrets(load(spark, tables_dir, "documents"))
    base, every = secrets.listed_spans(found)

    def count(kind: str) -> Column:
        number = secrets.KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        every.alias("spans"),
        F.size("random").cast("long").alias("n_random"),
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest document it is linked to by near-equal shingle sets."""
    return shingle_join.link_documents(load(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, verbatim or slightly edited."""
    return decontamination.find_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(load(spark, tables_dir, "pages"))


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, parts and checksums.

    ``restored_sha256`` is of the text rebuilt from the example alone.
    """
    made = infilling.fill_in_middle(load(spark, tables_dir, "documents").select("doc_id", "text"))
    restored = infilling.restore(F.col("output"), F.col("form"))
    return made.select(
        "row.doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


#: Licence names whose places are counted for every document.
COUNTED_NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, and where it names the most common ones."""
    scanned = licenses.scan_licenses(load(spark, tables_dir, "documents").select("doc_id", "text"))
    counted = F.filter("places", lambda p: p["phrase"].isin(list(COUNTED_NAMES)) & (p["kind"] != "tag"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scanned.withColumn("counted", counted).select(
        "row.doc_id",
        "n_words",
        F.size("counted").cast("long").alias("n_base"),
        F.array_min("counted.word").alias("first_word"),
        F.array_max("counted.word").alias("last_word"),
        joined(F.flatten("counted.labels")).alias("base_labels"),
        joined(F.col("labels")).alias("labels"),
        "score",
        "terms",
    )


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return divergence.source_divergence(load(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its lines that nearly repeat an earlier line of the collection."""
    lines = line_dedup.repeated_lines(load(spark, tables_dir, "documents"))
    return lines.groupBy("doc_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if("repeated").alias("n_repeated"),
        F.sort_array(F.collect_list(F.when(F.col("repeated"), F.col("line_no")))).alias("repeated_lines"),
    )
