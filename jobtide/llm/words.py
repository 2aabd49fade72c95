"""The words of a text column, found and hashed with array operations over all rows at once.

Words are runs of digits, letters a-z (A-Z count as a-z) and non-ASCII characters.
"""

import re

import numpy as np
import pyarrow as pa

from jobtide.llm.buffers import LOWER, utf8

#: Words hashed at a time.
WORDS_PER_BLOCK = 1 << 17

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_IN_WORD = np.array([WORD.match(bytes([b])) is not None for b in bytes(range(256)).lower()])
# Odd multipliers have an inverse modulo 2**64, which makes any span's hash a difference of prefix sums.
_BYTE_STEP, _WORD_STEP = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def powers(step: int, n: int) -> np.ndarray:
    powers = np.full(n, step, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def span_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, step: int) -> np.ndarray:
    """A polynomial hash of values[start:stop] for every span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(step, len(values)), out=sums[1:])
    return (sums[stops] - sums[starts]) * powers(pow(step, -1, 1 << 64), len(values) + 1)[starts]


class WordColumn:
    """The words of a text column: where each starts and stops, and each row's range of words."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8(texts)
        self.data, self.offsets = LOWER[data], offsets
        inside = np.concatenate([[False], _IN_WORD[data], [False]])
        before, after = inside[:-1].copy(), inside[1:].copy()
        starts, stops = after & ~before, before & ~after
        edges = np.unique(offsets)  # a word ends with its row
        both = before[edges] & after[edges]
        starts[edges[both]] = stops[edges[both]] = True
        self.starts, self.stops = np.flatnonzero(starts), np.flatnonzero(stops)
        self.rows = np.searchsorted(self.starts, offsets)

    def hashes(self, first: int, last: int, size: int | None = None) -> np.ndarray:
        """A hash for each of the words first to last - 1, or for the first `size` bytes of each."""
        low = self.starts[first]
        spans = self.starts[first:last] - low, self.stops[first:last] - low
        if size is not None:
            spans = spans[0], np.minimum(spans[1], spans[0] + size)
        values = span_hashes(self.data[low : self.stops[last - 1]].astype(np.uint64) + np.uint64(1), *spans, _BYTE_STEP)
        values ^= values >> np.uint64(29)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        return values ^ values >> np.uint64(32)

    def blocks(self, window: int):
        """First word of each block and the hashes of all windows of `window` words that begin in it."""
        n = len(self.starts)
        for first in range(0, n, WORDS_PER_BLOCK):
            last = min(n, first + WORDS_PER_BLOCK + window - 1)
            if last - first >= window:
                at = np.arange(last - first - window + 1)
                yield first, span_hashes(self.hashes(first, last), at, at + window, _WORD_STEP)

    def words(self, first: int, last: int) -> bytes:
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[first:last], self.stops[first:last], strict=True))
