"""Compressed full-text index over sequences of integers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

from tripmart.llm.arrays import U


class WaveletMatrix:
    """Counts a symbol's occurrences before any position, in one bit per symbol and level.

    Level by level, from the highest bit, symbols with a 0 move to the front and
    those with a 1 to the back, so a count is one look-up per level.
    """

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = levels
        self.bits, self.before, self.zeros = [], [], []
        for level in reversed(range(levels)):
            ones = (symbols >> level) & 1
            packed = np.packbits(ones.astype(np.uint8), bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(U)
            self.bits.append(packed)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(len(symbols) - int(ones.sum()))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        part = self.bits[level][word] & ((U(1) << (at & 63).astype(U)) - U(1))
        return self.before[level][word] + np.bitwise_count(part)

    def ranks(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` symbols equal ``symbol``, element by element."""
        base = np.zeros(len(at), np.int64)
        for level in range(self.levels):
            one = ((symbol >> (self.levels - 1 - level)) & 1).astype(bool)
            ones, ones_base = self._ones(level, at), self._ones(level, base)
            at = np.where(one, self.zeros[level] + ones, at - ones)
            base = np.where(one, self.zeros[level] + ones_base, base - ones_base)
        return at - base


class FmIndex:
    """Backward search for patterns of up to ``order`` symbols.

    ``text`` holds symbols from 1; 0 ends each sequence. Suffixes are sorted by
    their first ``order`` symbols, which is all that such patterns can tell apart.
    """

    def __init__(self, text: np.ndarray, order: int):
        rank, width = text.astype(np.int64), 1
        while width < order:
            ahead = np.concatenate([rank[width:], np.zeros(min(width, len(rank)), np.int64)])
            rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + ahead, return_inverse=True)[1]
            width *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        size = int(text.max(initial=0)) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.last_column = WaveletMatrix(text[self.suffixes - 1].astype(np.int64), max(1, size.bit_length()))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that start with ``symbol`` and go on as those in [low, high)."""
        both = self.last_column.ranks(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        return self.first[symbol] + both[:len(low)], self.first[symbol] + both[len(low):]

    def repeats(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For stretches of the indexed text, the range of suffixes that begin with the same symbols.

        Searched from the last symbol to the first. A search ends as soon as one
        suffix is left, as that must be the stretch's own.
        """
        low, high = self.first[text[starts + length - 1]], self.first[text[starts + length - 1] + 1]
        alive = np.flatnonzero(high - low > 1)
        for back in range(length - 2, -1, -1):
            if not len(alive):
                break
            low[alive], high[alive] = self.extend(text[starts[alive] + back], low[alive], high[alive])
            alive = alive[high[alive] - low[alive] > 1]
        return low, high
