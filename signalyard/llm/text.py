"""Words of whole text columns as 64-bit hashes, computed for a full Arrow column at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE, WORD, MARK = 0, 1, 2

#: Words end at ASCII white space only; every other byte belongs to a word.
BY_SPACE = np.full(256, WORD, np.uint8)
BY_SPACE[[32, *range(9, 14)]] = SPACE

#: As BY_SPACE, but runs of ASCII punctuation are tokens of their own.
BY_KIND = BY_SPACE.copy()
BY_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = MARK

_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]  # A-Z hash as a-z


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; a null is an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), ends


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(pow(_BASE, -1, 2**64), _BLOCK)


def _cut(data: np.ndarray, edges: np.ndarray, kinds: np.ndarray, start: int, stop: int) -> int:
    """Where to end a block that begins at ``start``: never inside a token, so a giant token makes a larger block."""
    end = start + _BLOCK
    if end >= stop:
        return stop
    spaces = np.flatnonzero(kinds[data[start:end]] == SPACE)
    edge = int(edges[np.searchsorted(edges, end, "right") - 1])
    best = max(edge, start + int(spaces[-1]) + 1 if len(spaces) else 0)
    if best > start:
        return best
    edge = int(edges[np.searchsorted(edges, end, "right")])
    while end < edge:
        spaces = np.flatnonzero(kinds[data[end:min(end + _BLOCK, edge)]] == SPACE)
        if len(spaces):
            return end + int(spaces[0])
        end += _BLOCK
    return edge


def word_hashes(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = BY_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every token, A-Z lower-cased, and the offsets of each text's tokens.

    A token's hash is a polynomial over its bytes, taken as a difference of running sums,
    so that a whole block costs a few array operations whatever the number of its tokens.
    """
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at, stop = int(offsets[0]), int(offsets[-1])
    while at < stop:
        end = _cut(data, offsets, kinds, at, stop)
        part = data[at:end]
        n = len(part)
        up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n))
        kind = kinds[part]
        edge = np.ones(n + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        lo, hi = np.searchsorted(offsets, [at, end])
        edge[offsets[lo:hi] - at] = True
        cuts = np.flatnonzero(edge)
        inside = kind[cuts[:-1]] != SPACE
        first, last = cuts[:-1][inside], cuts[1:][inside]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[part] * up[:n], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive tokens (over all texts; callers mask runs that cross texts)."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out + hashes[k:k + n] + np.uint64(k + 1))
    return out


def text_blocks(offsets: np.ndarray, size: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes each, to bound the memory that a batch takes."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last
