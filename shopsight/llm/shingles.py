"""Hashed words and word shingles of many texts at once, with NumPy.

A word's 64-bit hash is a polynomial over its bytes, taken from running sums over a block of texts, so
no Python loop runs per word. ASCII letters are lower-cased, and words are runs of characters other
than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled together; a longer text is handled alone.
BLOCK_BYTES = 1 << 20
_random = np.random.Generator(np.random.PCG64(2024))
_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]  # A-Z as a-z
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for every text the number of words before it; bounds start at 0."""
    up, down = _powers(max(BLOCK_BYTES * 2, 1 << (len(data) + 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    inside = ~_WHITE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    first[filled] = inside[filled]
    last[filled[1:] - 1] = inside[filled[1:] - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return _scrambled((sums[stops] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of texts as their bytes and bounds; null texts are empty."""
    texts = texts.fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, "right")) - 1)
        yield data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text of a binary array, in order."""
    for data, bounds in _blocks(texts):
        hashes, cuts = _word_hashes(data, bounds)
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            yield hashes[a:b]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of ``size`` words of each text, ascending.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    for data, bounds in _blocks(texts):
        hashes, cuts = _word_hashes(data, bounds)
        whole = max(0, len(hashes) - size + 1)
        grams = _scrambled(sum(hashes[k : k + whole] * _PLACES[k] for k in range(size)) + np.uint64(size))
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            if b - a >= size:
                yield np.unique(grams[a : b - size + 1])
            elif b > a:
                yield _scrambled(np.array([(hashes[a:b] * _PLACES[: b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield hashes[a:b]
