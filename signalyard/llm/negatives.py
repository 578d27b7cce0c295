"""Hard negatives: for each anchor vector, rows of other labels that score nearly as high as its best rows of the same label.

Vectors lie in buckets of similar length, each with sorted lists of its coordinates. What an anchor has found so far sets the
least score of interest. That bounds the angle between the anchor and a vector of the bucket, and so the values that the
vector can have in the anchor's largest coordinates. Only vectors inside all these ranges are multiplied out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.frames import materialize
from signalyard.operators.ranking import rows_below

#: Components are scaled by this and rounded down to whole numbers, so that scores are exact and the same on every machine.
SCALE = 256
#: The anchor's largest coordinates, whose value ranges are intersected.
FOCUS = 3
#: Anchors that one task searches for at once, and the parts into which the buckets are dealt for each such block of anchors.
ANCHORS = 2048
SLICES = 16
#: Widens the value ranges by more than the rounding of angles.
SLACK = 1e-6
NO_ID = 2**63 - 1

Batches = Iterator[pa.RecordBatch]


class Bucket:
    """Vectors of similar length with the sorted lists of the coordinates that were asked for."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray):
        self.vectors, self.ids, self.rows, self.labels = vectors, ids, rows, labels
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.longest, self.shortest = lengths.max(initial=0), lengths.min(initial=np.inf)
        self.units = vectors / np.maximum(lengths, 1e-300)[:, None]
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _sorted(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self._lists:
            order = np.argsort(self.units[:, coordinate])
            self._lists[coordinate] = order, self.units[order, coordinate]
        return self._lists[coordinate]

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray:
        """The vectors that can score ``least`` or more: all that do, and few others."""
        norm = np.sqrt(query @ query)
        length = norm * (self.longest if least > 0 else self.shortest)
        everything = np.arange(len(self.ids))
        if length == 0 or least <= -length:  # a zero vector scores 0
            return everything if least <= 0 else everything[:0]
        if least > length * (1 + SLACK):
            return everything[:0]
        angle = np.arccos(min(1.0, least / length))
        ranges = []
        for coordinate in np.argsort(-np.abs(query))[:FOCUS].tolist():
            own = np.arccos(np.clip(query[coordinate] / norm, -1, 1))
            low, high = np.cos(min(np.pi, own + angle)) - SLACK, np.cos(max(0.0, own - angle)) + SLACK
            order, values = self._sorted(coordinate)
            first, last = np.searchsorted(values, [low, high])
            ranges.append((last - first, coordinate, low, high, order[first:last]))
        ranges.sort(key=lambda r: r[0])
        found = ranges[0][4]
        for _, coordinate, low, high, _ in ranges[1:]:
            values = self.units[found, coordinate]
            found = found[(values >= low) & (values <= high)]
        return found


class Best:
    """The first ``count`` rows of one anchor in each of its bands of scores, by score and then by id."""

    def __init__(self, bands: list[tuple[float, float]], count: int):
        self.bands, self.count = bands, count
        self.found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in bands]

    def least(self) -> float:
        """The least score that can still enter a band."""
        return min((max(low, scores[-1]) if len(scores) == self.count else low for (low, _), (scores, _) in zip(self.bands, self.found)), default=np.inf)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        for k, (low, high) in enumerate(self.bands):
            first, last = np.searchsorted(-scores, -high, "left"), np.searchsorted(-scores, -low, "right")
            part = slice(first, min(last, first + self.count))
            both = np.concatenate([self.found[k][0], scores[part]]), np.concatenate([self.found[k][1], ids[part]])
            order = np.lexsort((both[1], -both[0]))[:self.count]
            self.found[k] = both[0][order], both[1][order]


def _matrix(cells: pa.Array) -> np.ndarray:
    """A row for each list of numbers, shorter ones filled up with zeros."""
    sizes = np.diff(cells.offsets.to_numpy())
    out = np.zeros((len(cells), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = cells.flatten().to_numpy()
    return out


def _pack(batches: Batches) -> Batches:
    for batch in batches:
        if len(batch):
            vectors = _matrix(batch["cells"])
            packed = [vectors.tobytes(), *[batch[c].to_numpy().astype(np.int64).tobytes() for c in ("vec_id", "row", "label")]]
            yield pa.RecordBatch.from_arrays([pa.array([batch["length"][0].as_py()]), pa.array([vectors.shape[1]], pa.int32()),
                                              *[pa.array([p], pa.binary()) for p in packed]], ["length", "width", "vectors", "ids", "rows", "labels"])


def _searcher(count: int, same_label: bool) -> Callable[[Batches], Batches]:
    """Searches every bucket for every anchor that comes beside it; buckets come by anchor block, the longest vectors first."""

    def results(anchors: list[dict], best: list[Best]) -> Batches:
        rows = [(a["row"], k, int(i), int(s)) for a, b in zip(anchors, best) for k, found in enumerate(b.found) for s, i in zip(*found)]
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["anchor", "band", "vec_id", "score"])

    def search(batches: Batches) -> Batches:
        block, anchors, best = None, [], []
        for batch in batches:
            for i in range(len(batch)):
                value = {c: batch[c][i] for c in batch.schema.names}
                if value["block"].as_py() != block:
                    yield from results(anchors, best)
                    block, anchors = value["block"].as_py(), value["anchors"].as_py()
                    best = [Best([(b["low"], b["high"]) for b in a["bands"]], count) for a in anchors]
                ids, rows, labels = (np.frombuffer(value[c].as_buffer(), np.int64) for c in ("ids", "rows", "labels"))
                vectors = np.frombuffer(value["vectors"].as_buffer()).reshape(len(ids), value["width"].as_py())
                bucket = Bucket(vectors, ids, rows, labels)
                for anchor, known in zip(anchors, best):
                    query = np.zeros(max(vectors.shape[1], len(anchor["cells"])))
                    query[:len(anchor["cells"])] = anchor["cells"]
                    query = query[:vectors.shape[1]]  # coordinates that the bucket lacks are zero there
                    near = bucket.candidates(query, known.least())
                    near = near[((labels[near] == anchor["label"]) == same_label) & (rows[near] != anchor["row"])]
                    if len(near):
                        known.add(vectors[near] @ query, ids[near])
        yield from results(anchors, best)

    return search


def _first(anchors: DataFrame, buckets: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The first ``count`` rows of each anchor and band: anchor, band, vec_id, score, rank."""
    blocks = anchors.groupBy(F.floor(F.col("place") / ANCHORS).cast("int").alias("block")).agg(
        F.collect_list(F.struct("row", "label", "cells", "bands")).alias("anchors"))
    n = (anchors.agg(F.max("place")).first()[0] or 0) // ANCHORS + 1
    met = (buckets.withColumn("slice", F.pmod(F.xxhash64("rows"), F.lit(SLICES)))
           .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).join(blocks, "block")
           .repartition("block", "slice").sortWithinPartitions("block", F.desc("length")))
    found = met.drop("slice").mapInArrow(_searcher(count, same_label), "anchor long, band long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score, for each anchor, positive and negative.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. A score is the inner product of two vectors whose
    components are ``floor(SCALE * x)``, exact up to 2 ** 53. An anchor's positives are its first ``positives`` other rows of the same label
    by falling score, then by vec_id. For each of them the first ``negatives`` rows of other labels are returned whose score is from
    ``least_percent`` to ``most_percent`` of the positive's; a positive with a negative score has none.

    Rows with a null label, a null vector, or a null, infinite or undefined component take no part. Missing components of shorter
    vectors count as zero. Repeated rows are rows of their own. Null ids come after all others.

    All rows are searched for every anchor, in blocks of both. Neither is ever collected whole: a task holds one block of ANCHORS
    anchors, what they have found so far, and one bucket of vectors.
    """
    ok = F.col("label").isNotNull() & ~F.exists("embedding", lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    cells = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("double"))
    rows = vectors.where(ok).select(
        F.monotonically_increasing_id().alias("row"), F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), cells.alias("cells"))
    rows = materialize(rows.withColumn("length", F.sqrt(F.aggregate("cells", F.lit(0.0), lambda a, x: a + x * x))), "vectors")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = materialize(rows.drop("is_anchor").repartitionByRange(parts, F.desc("length"), "row").sortWithinPartitions(F.desc("length"), "row")
                          .mapInArrow(_pack, "length double, width int, vectors binary, ids binary, rows binary, labels binary"), "buckets")

    anchors = materialize(rows_below(rows.where("is_anchor"), [], ["row"], "place").select("row", "vec_id", "label", "cells", "place"), "anchors")
    band = lambda low, high: F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))
    all_scores = anchors.withColumn("bands", F.array(band(F.lit(float("-inf")), F.lit(float("inf")))))
    chosen = materialize(_first(all_scores, buckets, positives, True), "positives").where("score >= 0")
    low, high = F.expr(f"({least_percent} * score + 99) div 100"), F.expr(f"{most_percent} * score div 100")
    # bands lie in the order of the positives' ranks, and only the last positives can lack one
    bands = chosen.groupBy(F.col("anchor").alias("row")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", band(low, high).alias("band")))), lambda b: b["band"]).alias("bands"))
    found = _first(anchors.join(bands, "row"), buckets, negatives, False)
    own_id = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return (found.withColumnsRenamed({"vec_id": "negative", "score": "negative_score", "rank": "place"})
            .join(chosen.select("anchor", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive"), F.col("score").alias("positive_score")), ["anchor", "band"])
            .join(anchors.select(F.col("row").alias("anchor"), "vec_id"), "anchor")
            .select(own_id("vec_id").alias("anchor_id"), own_id("positive").alias("positive_id"), F.col("place").alias("rank"),
                    own_id("negative").alias("negative_id"), "positive_score", "negative_score"))
