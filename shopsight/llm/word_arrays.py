"""Words of many texts at once as NumPy arrays: where each lies, and a hash that equal words share.

No Python loop runs per word. Texts are handled in blocks of about a megabyte, so memory follows the
longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0xD1342543DE82EF95


class Words(NamedTuple):
    """Words of a block of texts; those of text t are number ``cuts[t]`` up to ``cuts[t + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    cuts: np.ndarray


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """Random odd 64-bit numbers, the same in every process."""
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_codes(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """A number for every byte that belongs to words, and 0 for separators."""
    codes = odd_numbers(256, 1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> np.ndarray:
    powers = np.full(size, _BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of a binary array: number of the first text, their bytes and their bounds. Null texts are empty."""
    texts = texts.fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, "right")) - 1)
        yield at, data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def find_words(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> Words:
    """All words of a block; a word never goes on from one text to the next."""
    values = codes[data]
    inside = values != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]])[: len(data)]
    after = np.concatenate([inside[1:], [False]])[: len(data)]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    stops = np.flatnonzero(inside & (~after | edge[1:])) + 1
    cuts = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, stops, cuts)
    lengths = stops - starts
    first = np.cumsum(lengths) - lengths
    places = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = _powers(max(256, 1 << int(lengths.max()).bit_length()))
    return Words(mixed(np.add.reduceat(values[inside] * powers[places], first)), starts, stops, cuts)
