"""A full-text index over integer symbols that finds many phrases at once.

The text is kept as its Burrows-Wheeler transform in a wavelet matrix. A phrase
is found by reading it backwards and narrowing a range of suffixes by ranks;
where it stands follows from the nearest suffix whose position was sampled.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling. The last symbol must be the only smallest one."""
    n, reach = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    while True:
        key = rank * (n + 1)
        key[:-reach] += rank[reach:]
        order = np.argsort(key)
        new = np.empty(n, np.int64)
        new[order] = np.concatenate(([1], 1 + np.cumsum(np.diff(key[order]) != 0)))
        if new.max() == n:
            return order
        rank, reach = new, reach * 2


class PhraseIndex:
    """Index of a sequence of positive integers."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0)
        suffixes = suffix_array(text)
        last = text[suffixes - 1]
        self.size = len(text)
        self.levels = max(int(text.max()).bit_length(), 1)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=1 << self.levels))))
        sampled = suffixes % SAMPLE_EVERY == 0
        self.last, self.sampled = last, sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.samples = suffixes[sampled]
        self.ones, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bit = (last >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit, dtype=np.int32))).astype(np.int32))
            self.zeros.append(len(bit) - int(bit.sum()))
            last = np.concatenate((last[bit == 0], last[bit == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before row ``end`` of the transform."""
        start = np.zeros_like(end)
        for depth, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            up = (symbol >> (self.levels - 1 - depth)) & 1 == 1
            a, b = ones[start], ones[end]
            start, end = np.where(up, zeros + a, start - a), np.where(up, zeros + b, end - b)
        return end - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the rows of ``phrases``: row numbers and start positions."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[which, column]
            known = symbol < 1 << self.levels
            which, low, high, symbol = which[known], low[known], high[known], symbol[known]
            low, high = (self.before[symbol] + self.rank(symbol, x) for x in (low, high))
            found = low < high
            which, low, high = which[found], low[found], high[found]
        times = high - low
        rows = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return np.repeat(which, times), self._positions(rows)

    def _positions(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to sampled ones."""
        position, steps, left = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(left):
            done = self.sampled[rows]
            position[left[done]] = self.samples[self.sample_rank[rows[done]]] + steps
            left, rows = left[~done], rows[~done]
            symbol = self.last[rows]
            rows, steps = self.before[symbol] + self.rank(symbol, rows), steps + 1
        return position
