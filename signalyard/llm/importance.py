"""Quality selection: importance resampling with hashed n-gram models of good text and of all text, without toxic text."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.frames import materialize
from signalyard.llm.text import BY_KIND, column_bytes, text_blocks, windows, word_hashes

#: Hash buckets for tokens and pairs of tokens; also the bound on what is held in the driver's memory.
BUCKETS = 1 << 14
#: Labelled documents that the target model learns from, at most, picked by hash; as many again for what marks toxic text.
LABELLED = 20_000
#: Occurrences that a bucket is taken to have in both models besides those counted, and n-grams that a long text counts as.
PRIOR, EVIDENCE = 20.0, 100.0
#: An n-gram marks toxic text if chance would spread it so unevenly over toxic and clean texts with a probability of at most e^-SURE.
SURE = 12.0
#: A text counts as toxic from these log odds on, 7 to 1: a word typical of a style with many toxic texts is not enough.
TOXIC = 2.0


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens and of all pairs within a text, with the text that each belongs to."""
    hashes, starts = word_hashes(data, offsets, BY_KIND)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
    pairs = windows(hashes, 2)
    inside = owner[1:] == owner[:-1]
    return np.concatenate([hashes, pairs[inside]]), np.concatenate([owner, owner[1:][inside]])


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of ``texts``: one row per task and bucket is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            data, offsets = column_bytes(batch.column(0))
            for first, last in text_blocks(offsets):
                total += np.bincount(_buckets(_ngrams(data, offsets[first:last + 1])[0]), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    rows = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():
        out[bucket] = n
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """log(p_target / p_raw) per bucket, drawn towards 0 where the target text is too short to tell."""
    expected = target.sum() * raw / max(1, raw.sum())
    return np.log((target + PRIOR) / (expected + PRIOR))


@dataclass(frozen=True)
class ToxicMarks:
    """N-grams, by sorted hash, that set toxic texts apart, what the presence of each adds to a text's log odds, and the odds before."""

    hashes: np.ndarray
    adds: np.ndarray
    prior: float

    def log_odds(self, hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """The log odds that each text is toxic. A mark counts once in a text, and unmarked words do not outweigh it."""
        if not len(self.hashes):
            return np.full(texts, self.prior)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes
        seen = np.unique(owner[hit] * len(self.hashes) + at[hit])
        return self.prior + np.bincount(seen // len(self.hashes), self.adds[seen % len(self.hashes)], texts)


def toxic_marks(texts: DataFrame) -> ToxicMarks:
    """Learns from ``texts`` (text, toxic): in how many toxic and in how many clean texts does each n-gram occur?"""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(0))
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for first, last in text_blocks(offsets):
                hashes, owner = _ngrams(data, offsets[first:last + 1])
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                hashes, own = hashes[new], toxic[first:last][owner[new]]
                starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(hashes)), bool), hashes[1:] != hashes[:-1]]))
                n = np.diff(np.append(starts, len(hashes)))
                n_toxic = np.add.reduceat(own.astype(np.int64), starts) if len(starts) else n
                yield pa.RecordBatch.from_arrays([pa.array(hashes[starts].view(np.int64)), pa.array(n_toxic), pa.array(n - n_toxic)],
                                                 ["hash", "toxic", "clean"])

    n_toxic, n_clean = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    prior = math.log((n_toxic + 0.5) / (n_clean + 0.5)) if n_toxic and n_clean else -math.inf
    if prior == -math.inf:
        return ToxicMarks(np.zeros(0, np.uint64), np.zeros(0), prior)
    toxic, clean, both = F.col("toxic"), F.col("clean"), F.col("toxic") + F.col("clean")
    share = n_toxic / (n_toxic + n_clean)
    surprise = toxic * F.log(toxic / both / share) + F.when(clean > 0, clean * F.log(clean / both / (1 - share))).otherwise(0)
    found = (texts.select(F.col("text").cast("binary"), "toxic").mapInArrow(count, "hash long, toxic long, clean long")
             .groupBy("hash").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((toxic > share * both) & (surprise > SURE)).toPandas())
    hashes = found["hash"].to_numpy(np.int64).view(np.uint64)
    adds = np.log((found["toxic"].to_numpy(float) + 0.5) / (n_toxic + 1)) - np.log((found["clean"].to_numpy(float) + 0.5) / (n_clean + 1))
    order = np.argsort(hashes)
    return ToxicMarks(hashes[order], adds[order], prior)


def scored(docs: DataFrame, ratios: np.ndarray, marks: ToxicMarks) -> DataFrame:
    """``docs`` with ``log_weight``, the log importance weight of the whole text, and ``toxicity``, the log odds that it is toxic.

    The n-grams of a text depend on each other, so a long text's weight is tempered to that of ``EVIDENCE`` independent ones.
    Toxicity is not: a few abusive words count the same in a text of any length. Null and empty texts have log weight 0.
    """

    @F.arrow_udf("struct<log_weight: double, toxicity: double>")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = column_bytes(texts)
        weights, toxicity = [np.zeros(0)], [np.zeros(0)]
        for first, last in text_blocks(offsets):
            hashes, owner = _ngrams(data, offsets[first:last + 1])
            n = np.bincount(owner, minlength=last - first)
            weights.append(np.bincount(owner, ratios[_buckets(hashes)], last - first) * EVIDENCE / (EVIDENCE + n))
            toxicity.append(marks.log_odds(hashes, owner, last - first))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(weights)), pa.array(np.concatenate(toxicity))], ["log_weight", "toxicity"])

    return docs.withColumn("_score", score(F.col("text").cast("binary"))).withColumns(
        {"log_weight": F.col("_score.log_weight"), "toxicity": F.col("_score.toxicity")}).drop("_score")


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of ``column``, found by histograms of an ever narrower range."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return math.inf
    above, bins = 0, 4096
    while high > low:
        width = (high - low) / bins
        if low + width <= low:
            break
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        inside = rows.where(F.col(column).between(low, high)).groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for _, n, low_in, high_in in sorted(inside.collect(), reverse=True):
            if above + n >= k:
                low, high = low_in, high_in
                break
            above += n
    return low


def _gumbel(*key: str) -> Column:
    """Gumbel noise fixed by a row's key, so that a task that runs again draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), *key), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, labels: DataFrame, doubt: float = 5.0) -> DataFrame:
    """``docs`` with ``log_weight``, ``toxicity``, ``importance`` (with its noise) and ``chosen``, the quality verdict.

    Two generative models count hashed tokens and token pairs: one over all of ``docs``, one over documents labelled as good
    (``quality`` 1 and not ``toxic``; at most ``LABELLED`` of them, picked by hash). A text's log weight is the log of its probability
    under the second model over that under the first. Of n texts, Gumbel top-k draws k without replacement in proportion to their
    weights; k is the number of texts that the good model finds less than e^``doubt`` times less likely than the other, so only clear
    cases lose their place. Rows that tie with the last one chosen are chosen too.

    Texts with log odds of ``TOXIC`` or more, by the words and pairs that set texts labelled ``toxic`` apart, are never chosen and take
    no part in the draw.

    Null and empty texts weigh 1 (log 0) and stay. Labels that are null, repeated or contradictory count as good only if all that
    are given are good. Without labels every text weighs 1 and none is toxic. Columns of ``docs`` with the new names are replaced.
    """
    labelled = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    judged = (labelled.where(F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") != 0).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    marks = toxic_marks(materialize(docs.select("doc_id", "text").join(F.broadcast(judged), "doc_id").select("text", "toxic"), "labelled"))
    good = (labelled.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    target = ngram_counts(docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left_semi"))
    weighed = scored(docs, log_ratios(target, ngram_counts(docs)), marks).withColumn(
        "importance", F.col("log_weight") + _gumbel("doc_id", "log_weight"))
    keys = materialize(weighed.where(F.col("toxicity") < TOXIC).select("log_weight", "importance"), "weights")
    least = kth_largest(keys, "importance", keys.where(F.col("log_weight") > -doubt).count())
    return weighed.withColumn("chosen", (F.col("importance") >= least) & (F.col("toxicity") < TOXIC))
