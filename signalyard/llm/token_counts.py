"""Token counts under a unigram vocabulary, by forward scores shared along a trie of words."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.text import column_bytes, text_blocks

#: Words whose counts a Python worker keeps; beyond that it starts afresh, which costs time only.
KEPT_WORDS = 500_000
WORD_START = "▁"


def zipf_pieces(model_file: str) -> dict[str, float]:
    """The pieces of a public sentencepiece vocabulary with unigram log-probabilities.

    The file ranks its pieces but has no probabilities; by Zipf's law the piece of rank r
    has a probability in proportion to 1 / (r + 1).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (r + 1) for r in range(len(names))))
    return {name: -math.log(r + 1) - total for r, name in enumerate(names)}


class WordTokens(dict):
    """Token counts of words, as UTF-8 bytes; ``learn`` fills in those that are missing.

    It walks the trie of the new words depth first, which for sorted words is their order:
    the stack holds a forward score for each character of the current path, so a prefix that
    many words share is scored once. Only the counts at the ends of words are kept.
    """

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.pieces = pieces
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        ends: dict[str, set[int]] = {}
        for piece in pieces:
            ends.setdefault(piece[-1], set()).add(len(piece))
        self.ends = {c: sorted(sizes) for c, sizes in ends.items()}

    def learn(self, words: set[bytes]) -> None:
        if len(self) > KEPT_WORDS:
            self.clear()
        pieces, ends, unknown = self.pieces, self.ends, self.unknown
        last, scores, counts = "", [0.0], [0]
        for word in sorted(words.difference(self)):
            text = WORD_START + word.decode("utf-8", "replace")
            shared = len(os.path.commonprefix((last, text)))
            del scores[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                c = text[end - 1]
                best, count = scores[-1] + unknown, counts[-1] + len(c.encode())
                for size in ends.get(c, ()):
                    if size > end:
                        break
                    score = pieces.get(text[end - size:end])
                    if score is not None:
                        score += scores[end - size]
                        if score > best:
                            best, count = score, counts[end - size] + 1
                scores.append(best)
                counts.append(count)
            last = text
            self[word] = counts[-1]


_kept: dict[int, WordTokens] = {}


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_tokens.

    A token sequence is the most probable split of each white-space separated word, its start
    marked, into vocabulary pieces; a character that no piece covers counts as its UTF-8 bytes.
    Null and empty texts have no words and no tokens. Nothing is shuffled: each task scores the
    distinct words it meets, and its worker keeps them for the next task.
    """
    key = hash(frozenset(pieces.items()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _kept.get(key)
        if tokens is None:
            _kept.clear()
            tokens = _kept[key] = WordTokens(pieces)
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            n_words, n_tokens = [], []
            for first, last in text_blocks(offsets):
                words = [data[offsets[i]:offsets[i + 1]].tobytes().split() for i in range(first, last)]
                tokens.learn(set().union(*words))
                n_words += map(len, words)
                n_tokens += [sum(map(tokens.__getitem__, w)) for w in words]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                                             ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(count, "doc_id long, n_words long, n_tokens long")
