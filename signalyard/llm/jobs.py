"""The corpus operators applied to stored tables: each job takes a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import decontamination, importance, near_copies, packing, quality_rules, sharding, simhash, suffix_tree, token_counts, urls, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), token_counts.zipf_pieces(_tokenizer_file("piece_bpe_32k.model")))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failed rules, and whether the current policy keeps it."""
    judged = quality_rules.ledger(_table(spark, folder, "documents"))
    base = quality_rules.fails(quality_rules.BASE)
    return judged.withColumns({"base_failed": base, "kept": ~base & ~quality_rules.fails(quality_rules.PROSE_1)})


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram and suffix-tree scores of every document, learned from all but a seventh held out by id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return suffix_tree.score_texts(_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as read back from the archives that hold all pages."""
    return warc.archive_pages(_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of 5-word n-grams and the group of near copies that it belongs to."""
    return near_copies.near_copy_groups(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and the number of edited words."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return urls.filter_urls(_table(spark, folder, "pages")).select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of at most 2048 tokens."""
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack(packing.token_pieces(_table(spark, folder, "documents"), file.read()))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 40 with nearly equal bytes, and its place there."""
    return sharding.shard_records(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def importance_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight and whether resampling towards good text chooses it."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "labels")).select(
        "doc_id", "log_weight", "importance", "chosen")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of documents whose fingerprints are within two bits."""
    return simhash.near_copy_groups(_table(spark, folder, "documents"))
