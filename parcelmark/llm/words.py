"""Hashes of words and of runs of words for whole Arrow columns of text.

A word is a run of bytes other than ``[\\x20\\x09-\\x0D]``. Hashes are
polynomials modulo 2**64 over a random table, taken from prefix sums, so a
block of texts costs a few vector operations whatever its number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def step(k: int) -> np.uint64:
    """The k-th of well-spread 64-bit constants."""
    return np.uint64(k * MULTIPLIER % (1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    both = []
    for base in (MULTIPLIER, inverse):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``codes[start:end]`` for each pair of bounds."""
    up, down = _powers(1 << max(20, int(len(codes)).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's bounds in them; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


@dataclass
class WordBlock:
    """The words of consecutive texts: rows ``first`` to ``first + len(bounds) - 2``."""

    first: int
    data: np.ndarray     # bytes of the texts
    edges: np.ndarray    # bytes of text i: edges[i] to edges[i + 1]
    starts: np.ndarray   # of words, in ``data``
    ends: np.ndarray
    bounds: np.ndarray   # words of text i: bounds[i] to bounds[i + 1]
    hashes: np.ndarray   # of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def run_starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of every run of ``length`` words in one text, and its text."""
        runs = np.maximum(self.counts - length + 1, 0)
        text = np.repeat(np.arange(len(runs)), runs)
        skipped = np.cumsum(runs) - runs
        return np.arange(len(text)) - skipped[text] + self.bounds[:-1][text], text


def word_blocks(texts: pa.Array) -> Iterator[WordBlock]:
    """Cut a column into blocks of about a megabyte (one text at least)."""
    data, bounds = text_bytes(texts)
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1
        last = max(last, first + 1)
        part = data[bounds[first]:bounds[last]]
        edges = bounds[first:last + 1] - bounds[first]
        inside = ~IS_SPACE[part]
        fresh = inside.copy()
        fresh[1:] &= ~inside[:-1]
        heads = edges[:-1][edges[:-1] < len(part)]
        fresh[heads] = inside[heads]
        stop = inside.copy()
        stop[:-1] &= ~inside[1:]
        tails = edges[1:][edges[1:] > 0] - 1
        stop[tails] = inside[tails]
        starts, ends = np.flatnonzero(fresh), np.flatnonzero(stop) + 1
        yield WordBlock(first, part, edges, starts, ends, np.searchsorted(starts, edges),
                        run_hashes(BYTE_CODES[part], starts, ends))
        first = last
