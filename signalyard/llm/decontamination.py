"""Finds benchmark passages in documents: runs of words that the allowed edits must leave whole, then exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.text import BY_SPACE, column_bytes, text_blocks, windows, word_hashes

#: A passage counts as found with at most this share of its words inserted, deleted or replaced.
EDIT_SHARE = 0.1
#: Passages of fewer words turn up by chance and are not searched.
LEAST_WORDS = 5
#: Items in one block.
BLOCK_ITEMS = 20_000
#: Bits of the table that tells which runs of words belong to a benchmark item.
FILTER_BITS = 20


def _edits(item: np.ndarray, text: np.ndarray, row: np.ndarray) -> np.ndarray:
    """For each end in ``text``, the least edits between ``item`` and words up to there; ``row`` has the cost of each beginning."""
    steps = np.arange(len(text) + 1)
    for symbol in item:
        new = np.concatenate([[row[0] + 1], np.minimum(row[1:] + 1, row[:-1] + (text != symbol))])
        row = np.minimum.accumulate(new - steps) + steps
    return row


def closest_place(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """The least edits between ``item`` and any part of ``text``, that part's first word and length; None if over ``most``."""
    if np.count_nonzero(np.isin(item, text)) < len(item) - most:
        return None
    by_start = _edits(item[::-1], text[::-1], np.zeros(len(text) + 1, np.int64))[::-1]
    start = int(by_start.argmin())
    if by_start[start] > most:
        return None
    return int(by_start[start]), start, int(_edits(item, text[start:], np.arange(len(text) - start + 1)).argmin())


class PassageIndex:
    """Runs of ``LEAST_WORDS`` words from a block of benchmark items.

    An item that allows k edits gives k + 1 runs without common words. Each edit spoils one run at most, so every passage
    within the allowed edits holds at least one of them unchanged. Texts that share an id are one item, named by the place of the
    first in ``ids``; each text without an id is an item of its own.
    """

    def __init__(self, items: Sequence[tuple[int | None, str]]):
        self.ids, first = [item for item, _ in items], {}
        names = [n if item is None else first.setdefault(item, n) for n, item in enumerate(self.ids)]
        texts = pa.array([text for _, text in items], pa.string())
        words, starts = word_hashes(*column_bytes(texts), BY_SPACE)
        self.items = [(name, words[a:b]) for name, a, b in zip(names, starts, starts[1:]) if b - a >= LEAST_WORDS]
        runs = []
        for n, (_, own) in enumerate(self.items):
            pieces = math.floor(EDIT_SHARE * len(own)) + 1
            hashes = windows(own, LEAST_WORDS)
            runs += [(hashes[at], n, at) for at in range(0, pieces * (len(own) // pieces), len(own) // pieces)]
        keys = np.array([key for key, _, _ in runs], np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.places = keys[order], np.array([place for _, *place in runs], np.int64).reshape(-1, 2)[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[keys >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, words: np.ndarray, ends: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """For texts given by the offsets ``ends`` of their words: (text, item) to its best (edits, first word, words)."""
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        hashes = windows(words, LEAST_WORDS)
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        low, high = np.searchsorted(self.keys, hashes[at], "left"), np.searchsorted(self.keys, hashes[at], "right")
        hit = low < high
        at, low, high = at[hit], low[hit], high[hit]
        owner = np.searchsorted(ends, at, "right") - 1
        edited = {}
        for here, text, a, b in zip(at.tolist(), owner.tolist(), low.tolist(), high.tolist()):
            first, last = int(ends[text]), int(ends[text + 1])
            for n, offset in self.places[a:b].tolist():
                item, own = self.items[n]
                start = here - offset
                if start >= first and start + len(own) <= last and np.array_equal(own, words[start:start + len(own)]):
                    best = (0, start - first, len(own))
                    found[text, item] = min(best, found.get((text, item), best))
                else:
                    edited[text, n, start] = None
        for text, n, start in edited:
            item, own = self.items[n]
            most = math.floor(EDIT_SHARE * len(own))
            if not most or found.get((text, item), (2,))[0] < 2:
                continue
            first, last = int(ends[text]), int(ends[text + 1])
            begin = max(first, start - most)
            match = closest_place(own, words[begin:min(last, start + len(own) + most)], most)
            if match:
                best = (match[0], begin - first + match[1], match[2])
                found[text, item] = min(best, found.get((text, item), best))
        return found


def _blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """The benchmark in indexes of bounded size. Repeated items count once; items without a text are left out."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield PassageIndex([tuple(r) for r in mine.orderBy("item_id", "text").collect()])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row and benchmark item found in it: doc_id, item_id, edits, first_word, n_words.

    Words are compared without regard to ASCII case. ``edits`` is the exact word edit distance of the best place;
    up to ``EDIT_SHARE`` of the item's words are allowed, and every such passage is found. Items of under ``LEAST_WORDS`` words and
    null or empty texts match nothing. The benchmark is read in blocks of bounded size, and every block is held against all
    documents. A text without an id is searched too and gives rows with a null ``item_id``.
    """
    schema = "doc_id long, item_id long, edits int, first_word long, n_words int"
    out = None
    for index in _blocks(benchmark):
        part = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(_searcher(index), schema)
        out = part if out is None else out.unionByName(part)
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which ``find_passages`` finds nothing; texts stay where they are, nothing is shuffled."""
    clean = docs
    for index in _blocks(benchmark):
        clean = clean.where(~_holds(index)(F.col("text").cast("binary")))
    return clean


def _holds(index: PassageIndex):
    @F.arrow_udf("boolean")
    def holds(texts: pa.Array) -> pa.Array:
        data, offsets = column_bytes(texts)
        found = np.zeros(len(texts), bool)
        for first, last in text_blocks(offsets, 1 << 20):
            hits = index.search(*word_hashes(data, offsets[first:last + 1]))
            found[[first + text for text, _ in hits]] = True
        return pa.array(found)

    return holds


def _searcher(index: PassageIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            items, rows, docs = [], [], []
            for first, last in text_blocks(offsets, 1 << 20):
                words, ends = word_hashes(data, offsets[first:last + 1])
                for (text, item), match in index.search(words, ends).items():
                    docs.append(first + text)
                    items.append(index.ids[item])
                    rows.append(match)
            table = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(docs, pa.int64())), pa.array(items, pa.int64()), pa.array(table[:, 0].astype(np.int32)),
                 pa.array(table[:, 1]), pa.array(table[:, 2].astype(np.int32))], ["doc_id", "item_id", "edits", "first_word", "n_words"])

    return search
