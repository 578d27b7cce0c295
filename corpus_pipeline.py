"""From raw documents to training sequences: select, filter, drop near copies, decontaminate, pack.

Each stage takes (spark, docs, folder), works on all that the stage before it kept, and returns a table that is written and
read again before the next one. Every stage but the last returns documents with the columns that they came with, which stay
untouched whatever their names: operators see them as one column beside a document's id and text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.frames import materialize
from signalyard.llm import decontamination, importance, near_copies, packing, quality_rules


def _beside(docs: DataFrame) -> DataFrame:
    """Each document's id and text, for an operator to add its verdicts to, with all other columns in one named ``doc``."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("nothing else"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("doc"))


def _restored(judged: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents of ``judged`` with the columns of ``docs`` alone."""
    return judged.select(*[c if c in ("doc_id", "text") else F.col("doc")[c].alias(c) for c in docs.columns])


def select_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that importance resampling chooses as like the labelled good ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _restored(importance.resample(_beside(docs), labels).where("chosen"), docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that fail no rule of the current policy."""
    return _restored(quality_rules.judged(_beside(docs)).where(~quality_rules.fails(quality_rules.PROSE_1)), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id.

    Rows are numbered once and written, so that the numbers of the rows to keep mean the same rows when they are looked up.
    Tasks hold one bit for each row, 64 to a number, so that no text is shuffled to look it up.
    """
    rows = materialize(_beside(docs).withColumn("row", F.monotonically_increasing_id()), "numbered")
    groups = near_copies.near_copy_groups(rows, F.col("row"))
    some, bit = F.shiftright("row", 6).alias("some"), F.col("row").bitwiseAND(F.lit(63)).cast("int")
    kept = groups.where("row = first_row").groupBy(some).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return _restored(rows.withColumn("some", some).join(F.broadcast(kept), "some").where(F.getbit("bits", bit) == 1), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return _restored(decontamination.without_passages(_beside(docs), spark.read.parquet(f"{folder}/benchmark.parquet")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents left, each with its place in a training sequence of at most 2048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack(packing.token_pieces(docs, file.read()))


STAGES = [
    ("quality classifier", select_good_text),
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents of ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
