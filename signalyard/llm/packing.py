"""Packs documents into as few fixed-length token sequences as it can, with a bound that certifies the count."""

from __future__ import annotations

import math
import os
import re
import string
import zlib
from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.frames import materialize
from signalyard.llm.text import column_bytes, text_blocks

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Pieces packed by one task, and rounds of exchange after which open gaps are accepted.
GROUP_PIECES, MAX_ROUNDS = 50_000, 6
#: Words whose ids a Python worker keeps; beyond that it starts afresh, which costs time only.
KEPT_WORDS = 1_600_000
#: Marks at the end of a word that are encoded apart from it.
STOPS = string.punctuation.encode()
#: What stands between words that are encoded as one text, and how many words such a text holds.
MARK, MARKED_PARTS = b";", 100
#: Words of these lower-case letters alone are what a tokenizer's normalizer and word pattern leave as they are.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit numbers.

    Holds for tokenizers that lower-case, never join text across white space, and part letters and digits from the
    stops after them: a text's ids are those of its words in turn, and ``Word,`` has the ids of ``word`` and of ``,``.
    Where the vocabulary works on bytes and marks the tokens that end a word, words of letters go to its merges directly.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) if "ByteLevel" in tokenizer_json else None
        vocabulary = self.merges.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def learn(self, words: set[bytes]) -> None:
        if len(self) > KEPT_WORDS:
            self.clear()
        parts = {word: self._parts(word) for word in words.difference(self)}
        new = {part for own in parts.values() for part in own}.difference(self)
        self._encode_letters(list(filter(LETTERS.fullmatch, new)))
        self._encode(list(new.difference(self)))
        for word, own in parts.items():
            self[word] = b"".join([self[part] for part in own])

    def _encode_letters(self, words: list[bytes]) -> None:
        """Encodes many words of letters per text; a text whose words cannot be told apart is left out."""
        if not self.ends_word.any():
            return
        texts = [words[first:first + MARKED_PARTS] for first in range(0, len(words), MARKED_PARTS)]
        for some, ids in zip(texts, self._ids([b" ".join(some) for some in texts], self.merges)):
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(some):
                self.update(zip(some, map(ids.tobytes().__getitem__, map(slice, [0, *ends[:-1]], ends))))

    def _encode(self, parts: list[bytes]) -> None:
        """Encodes many parts per text with a mark between them, as each text costs more than a part; odd ones go alone."""
        alone = [part for part in parts if MARK in part or b"<|" in part]
        joined = [part for part in parts if MARK not in part and b"<|" not in part]
        mark = self._ids([MARK])[0]
        texts = [joined[first:first + MARKED_PARTS] for first in range(0, len(joined), MARKED_PARTS)]
        for some, ids in zip(texts, self._ids([(b" " + MARK + b" ").join(some) for some in texts])):
            ends = np.append(np.flatnonzero(ids == mark), len(ids)) if len(mark) == 1 else ids[:0]
            if len(ends) != len(some):  # the tokenizer made marks of other characters
                alone += some
                continue
            found, ends = ids.tobytes(), (4 * ends).tolist()
            self.update(zip(some, map(found.__getitem__, map(slice, [0, *(end + 4 for end in ends[:-1])], ends))))
        self.update(zip(alone, (ids.tobytes() for ids in self._ids(alone))))

    def _ids(self, texts: list[bytes], tokenizer: Tokenizer | None = None) -> list[np.ndarray]:
        found, tokenizer = [], tokenizer or self.tokenizer
        for first in range(0, len(texts), 500):
            some = [text.decode() for text in texts[first:first + 500]]
            found += [np.array(one.ids, "<u4") for one in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        return found

    @staticmethod
    def _parts(word: bytes) -> tuple[bytes, ...]:
        if b"<|" in word:  # special tokens are found before letters are lower-cased
            return (word,)
        word = word.lower()
        core = word.rstrip(STOPS)
        return (core, word[len(core):]) if len(core) < len(word) and core[-1:].isalnum() else (word,)


COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"

_kept: dict[int, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces that each document is cut into: doc_id, piece, start, length, ids_crc32.

    A document is the ids of its text and then ``end_id``; only one longer than ``capacity`` is cut.
    """
    end, key = np.array([end_id], "<u4").tobytes(), hash(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _kept.get(key)
        if ids is None:
            _kept.clear()
            ids = _kept[key] = WordIds(tokenizer_json)
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            rows = []
            for first, last in text_blocks(offsets):
                words = [data[offsets[i]:offsets[i + 1]].tobytes().split() for i in range(first, last)]
                ids.learn(set().union(*words))
                for i, own in enumerate(words, first):
                    tokens = b"".join(map(ids.__getitem__, own)) + end
                    for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        part = tokens[at:at + 4 * capacity]
                        rows.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            table = np.array(rows, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)), *map(pa.array, table[:, 2:].T.copy())],
                COLUMNS)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        cut, PIECE)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin that still has room."""
    bins = np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0  # bit r of rooms: some bin has r tokens left
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b, n = capacity, n, n + 1
        bins[i] = b
        by_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that any packing needs, by dual feasible functions.

    For a threshold t up to half the capacity, items over ``capacity - t`` count as whole bins and
    items under t as nothing: what fits a bin still fits after that, so the sum bounds the count.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    total, number = np.cumsum(counts * np.arange(capacity + 1)), np.cumsum(counts)
    t = np.arange(capacity // 2 + 1)
    middle = total[capacity - t] - np.where(t > 0, total[np.maximum(t - 1, 0)], 0)
    return int((number[-1] - number[capacity - t] + -(-middle // capacity)).max())


def _group_packer(turn: int, capacity: int, final: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs one group and marks the pieces whose sequences are opened for the next exchange."""

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")
        sizes = rows["length"].to_numpy()
        bins = best_fit_decreasing(sizes, capacity)
        filled = np.bincount(bins, weights=sizes).astype(np.int64)
        gap = len(filled) - fewest_bins(sizes, capacity)
        opened = np.zeros(len(filled), bool)
        if not final:
            opened[np.argsort(filled, kind="stable")[:1 + 16 * gap]] = True
        order = np.argsort(bins, kind="stable")
        rows, bins, sizes = rows.iloc[order], bins[order], sizes[order]
        before = np.cumsum(sizes) - sizes
        sequence = ((turn + 1) << 56) + (int(key[0]) << 28) + bins
        return rows[[*COLUMNS, "row"]].assign(
            sequence_id=sequence, offset=before - before[np.searchsorted(bins, bins)], opened=opened[bins])

    return pack_group


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id (any number) and offset, the place in the sequence, gapless from 0.

    Pieces are dealt into groups at random and each group is packed by best-fit decreasing. A
    group whose count meets the lower bound is certified: only its loosest sequence is opened again. A group
    with a gap opens more of its loosest sequences. All that was opened is exchanged between the
    groups, in fewer of them, and packed again, until one certified group is left. Repeated rows are
    packed as pieces of their own; an empty table gives no rows.
    """
    pieces = materialize(pieces.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "pieces")
    whole = pieces.where(F.col("length") == capacity).select(
        *COLUMNS, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    open_rows, closed = pieces.where(F.col("length") < capacity), [whole]
    left = open_rows.count()
    for turn in range(MAX_ROUNDS):
        groups = max(1, math.ceil(left / GROUP_PIECES))
        final = groups == 1 or turn == MAX_ROUNDS - 1

        group = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups))
        packed = open_rows.withColumn("group", group).groupBy("group").applyInPandas(
            _group_packer(turn, capacity, final), f"{PIECE}, row long, sequence_id long, offset long, opened boolean")
        if final:
            closed.append(packed.select(*COLUMNS, "sequence_id", "offset"))
            break
        packed = materialize(packed, "packed")
        closed.append(packed.where(~F.col("opened")).select(*COLUMNS, "sequence_id", "offset"))
        open_rows = packed.where("opened").select(*COLUMNS, "row")
        left = open_rows.count()
    out = closed[0]
    for part in closed[1:]:
        out = out.unionByName(part)
    return out
