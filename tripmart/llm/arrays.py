"""Text in Arrow columns as numpy arrays: words, lines and rolling fingerprints.

Functions work on many texts laid end to end, so their cost is that of a few
passes over the bytes. Fingerprints are polynomials modulo 2**64 over random
values, put through a mixing step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

# Bytes that end a word: space and 0x09 to 0x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=U) * U(2) + U(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    grown = lambda b: np.concatenate([np.ones(1, U), np.cumprod(np.full(size - 1, b, U), dtype=U)])
    return grown(BASE), grown(INVERSE)


class Rolling:
    """Fingerprints of any stretches of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self.down = _powers(1 << max(10, int(len(values)).bit_length()))
        self.sums = np.concatenate([np.zeros(1, U), np.cumsum(values * up[:len(values)], dtype=U)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def grams(self, size: int) -> np.ndarray:
        """Of every stretch of ``size`` values."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * self.down[:n]) if n > 0 else np.zeros(0, U)


def text_chunks(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into stretches of about ``limit`` bytes, whole texts each.

    Yields the first row's number, the bytes, and the rows' offsets into them
    (one more than rows). A null text has no bytes; a text above the limit
    comes alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def pieces_between(separator: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of the runs of False in ``separator``, cut where a text ends."""
    inside = ~separator
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= separator[:-1]
    ends[:-1] &= separator[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of the words, which are runs of other bytes than white space."""
    return pieces_between(SPACE[data], offsets)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every stretch of ``size`` values, by doubling."""
    if len(values) < size:
        return values[:0]
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``start .. start + count - 1``, one after the other."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)
