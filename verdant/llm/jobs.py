"""Corpus jobs over the stored tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import chat, decontaminate, licenses, manifest, mixing, neighbours, phrases, pii, quality, similarity, tokens, urls, warc
from verdant.llm.common import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures, probability of good quality and verdict of every document."""
    return quality.judge_quality(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe each by what its training text reads back as.

    Digests are hexadecimal SHA-256: of role and text of all turns, each followed by a line end,
    and of the text that the loss counts.
    """
    read = chat.read_formatted(chat.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"), "valid")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: places of fixed phrases, and labels from all templates."""
    found = licenses.scan_licenses(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"), F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, and whether they make up too much of it."""
    found = decontaminate.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    counted = found.withColumn("n_hit", decontaminate.hit_words(F.col("ranges")))
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal texts that each document belongs to."""
    return similarity.similar_groups(_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, each payload once, and describe every record as read back from the archives."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder, id_col="page_id", url_col="url", payload_col="html")
    return warc.payload_facts(warc.read_archives(spark, folder)).withColumnRenamed("id", "page_id")


def vocabulary(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file from the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise all documents into shards in training order; one row per sequence, as read back."""
    return written_sequences(_table(spark, tables_dir, "documents"))


def written_sequences(docs: DataFrame) -> DataFrame:
    """Write documents to shards, read these back, and add a hash of each sequence's ids to the index."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "shards")
    index = tokens.write_training_order(docs, folder, vocabulary())
    read = tokens.read_shards(spark, folder).select("slot", F.xxhash64("ids").alias("ids_hash"))
    return index.join(read, "slot")


def filtered_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Captures ``page_id, url, fetched_at`` with the lists that blocked them when they were fetched."""
    found = urls.match_lists(captures, entries, id_col="page_id", url_col="url", time_col="fetched_at")
    return found.withColumnRenamed("id", "page_id").withColumn("blocked", F.size("lists") > 0)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets in every document, as spans to redact."""
    model = pii.fit_span_model(pii.example_spans(spark))
    found = pii.find_personal_data(_table(spark, tables_dir, "documents"), model)

    def count(kind: int, name: str):
        return F.size(F.filter("formats", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{name}")

    counts = [count(kind, name) for kind, name in enumerate(pii.FORMATS)]
    return found.select("doc_id", *counts, F.sha2(pii.span_list(F.col("formats")), 256).alias("base_sha256"),
                        pii.span_list(F.col("spans")).alias("spans"))


def checked_documents(docs: DataFrame) -> DataFrame:
    """Manifest of all documents by language, and whether each ``received_text`` still fits its root."""
    return manifest.check_documents(docs, ["doc_id", "source", "lang", "n_chars", "text"], tree_col="lang", id_col="doc_id",
                                    received={"text": "received_text"})


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return phrases.find_phrases(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    rows = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(rows, rows.where(F.col("vec_id") % 100 == 0))
