"""Near-copy groups by SimHash: every pair of fingerprints within the radius, found by tiled exact comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.frames import materialize
from signalyard.llm.components import connected_components
from signalyard.llm.text import text_blocks

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints link when they differ in at most this many of their 64 bits.
RADIUS = 2
#: A tile holds about this many fingerprints, so that one comparison of two tiles takes a bounded time and memory.
TILE = 4096
#: A fingerprint's quarters of 16 bits. The bits in which two differ are at least the sum of their quarters' differences in bit counts.
QUARTERS = 4

Batches = Iterator[pa.RecordBatch]


def shingle_hashes(text: bytes) -> list[int]:
    """The XXH64 of every run of three words (A-Z lower-cased, one space between), or of all words if they are fewer."""
    words = text.lower().split()
    joined = b" ".join(words)
    if len(words) <= SHINGLE_WORDS:
        return [xxhash.xxh64_intdigest(joined, SEED)] if words else []
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    starts, view, digest = starts.tolist(), memoryview(joined), xxhash.xxh64_intdigest
    return [digest(view[a:b - 1], SEED) for a, b in zip(starts, starts[SHINGLE_WORDS:])]


def fingerprint(hashes: list[int]) -> int:
    """The bits that are set in over half of the hashes; 0 without hashes."""
    ones = np.zeros(64, np.int64)
    values = np.array(hashes, np.uint64)
    for first in range(0, len(values), 1 << 16):  # a very long text is counted in parts
        part = values[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(values), bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Batches) -> Batches:
    for batch in batches:
        texts = batch.column(1)
        prints = np.fromiter((fingerprint(shingle_hashes(text.as_buffer().to_pybytes() if text.is_valid else b"")) for text in texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "node"])


def tile_links(left: np.ndarray, right: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs of ``left`` and ``right`` within the radius do.

    Every pair is compared. Of those within the radius only a spanning star of each group is returned, so a tile of
    near copies gives as many links as it has fingerprints, not as it has pairs.
    """
    nodes = np.unique(np.concatenate([left, right]))
    a, b = np.searchsorted(nodes, left), np.searchsorted(nodes, right)
    root = np.arange(len(nodes))
    rows = max(1, (1 << 20) // max(1, len(right)))
    for first in range(0, len(left), rows):
        i, j = np.nonzero(np.bitwise_count(left[first:first + rows, None] ^ right[None, :]) <= radius)
        i, j = a[i + first], b[j]
        while True:  # joins the groups of linked fingerprints under their smallest one
            x, y = root[i], root[j]
            apart = x != y
            if not apart.any():
                break
            i, j, x, y = i[apart], j[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root != root[root]).any():
                root = root[root]
    own = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[own], nodes[root[own]]


def _compare(batches: Batches) -> Batches:
    for batch in batches:
        for left, right in zip(batch.column(0), batch.column(1)):
            a, b = tile_links(np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64))
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def _pack(batches: Batches) -> Batches:
    for batch in batches:
        lists = batch.column(3)
        packed = pa.array([np.asarray(x.values).tobytes() for x in lists], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], packed], ["counts", "cell", "part", "prints"])


def neighbours() -> list[list[int]]:
    """Steps from the bit counts of a fingerprint's quarters to all those within the radius, one of each opposite two."""
    steps = np.stack(np.meshgrid(*[np.arange(-RADIUS, RADIUS + 1)] * QUARTERS, indexing="ij"), -1).reshape(-1, QUARTERS)
    return [step for step in steps[np.abs(steps).sum(axis=1) <= RADIUS].tolist() if step >= [0] * QUARTERS]


def _cell(counts: list) -> F.Column:
    """One number for the four bit counts, each from 0 to 16 before a step and from -2 to 18 after it."""
    return sum((count + RADIUS) * 32 ** i for i, count in enumerate(counts))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column ``node`` as all pairs within the radius do.

    Fingerprints with equal bit counts in all four quarters form a cell, cut into tiles. A tile meets only tiles of
    cells whose counts differ by no more than the radius in all: other pairs cannot link.
    """
    counts = [F.bit_count(F.shiftrightunsigned("node", 16 * i).bitwiseAND(0xFFFF)) for i in range(QUARTERS)]
    placed = prints.select("node", F.array(*counts).alias("counts")).withColumn("cell", _cell([F.col("counts")[i] for i in range(QUARTERS)]))
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    tiles = materialize(placed.join(sizes, "cell").groupBy("counts", "cell", part.alias("part")).agg(F.collect_list("node").alias("prints"))
                        .mapInArrow(_pack, "counts array<int>, cell int, part long, prints binary"), "tiles")
    near = F.array(*[F.struct(_cell([F.col("counts")[i] + step[i] for i in range(QUARTERS)]).alias("other"), F.lit(any(step)).alias("apart"))
                     for step in neighbours()])
    pairs = (tiles.select(F.col("prints").alias("left"), F.col("part").alias("left_part"), F.inline(near))
             .join(tiles.select(F.col("cell").alias("other"), "part", F.col("prints").alias("right")), "other")
             .where("apart OR left_part <= part").select("left", "right"))
    return pairs.mapInArrow(_compare, "a long, b long")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; others are ignored): doc_id, fingerprint, component_id.

    ``fingerprint`` has 16 lower-case hex digits. Documents link when their fingerprints differ in at most ``RADIUS`` bits,
    and ``component_id`` is the smallest doc_id that links reach. Null, empty and blank texts have the fingerprint zero,
    which links like any other. Null ids never name a group; a group of null ids only has a null ``component_id``.

    Rows with equal fingerprints are one node, so copies, however many, never meet each other.
    """
    rows = materialize(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(_fingerprints, "doc_id long, node long"), "fingerprints")
    firsts = rows.groupBy("node").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(firsts))
    placed = materialize(firsts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
    named = placed.join(placed.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("node", "component_id")
    return rows.join(named, "node").select("doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")
