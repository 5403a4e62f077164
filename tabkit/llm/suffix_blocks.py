"""Where blocks of a sequence occur again close by.

The suffixes of a sequence are sorted by prefix doubling. Each step orders all
blocks of one power-of-two length, so a block's occurrences are a range of the
finished suffix array. Its values are kept in a wavelet matrix, which tells the
nearest occurrence before and after a place from such a range.
"""

from __future__ import annotations

import numpy as np


class ValueRanges:
    """A wavelet matrix over non-negative integers that counts and selects within ranges of places."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.int32)
        self.levels = max(int(values.max(initial=0)).bit_length(), 1)
        self.ones, self.zeros = [], []
        for level in reversed(range(self.levels)):
            up = (values >> level & 1).astype(bool)
            self.ones.append(np.concatenate(([0], np.cumsum(up, dtype=np.int32))))
            self.zeros.append(np.int32(len(values) - self.ones[-1][-1]))
            values = np.concatenate((values[~up], values[up]))

    def count_below(self, first: np.ndarray, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in places ``first`` to ``end`` are less than ``bound``."""
        below = np.where(bound >> self.levels, end - first, 0)
        for depth, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            a, b = ones[first], ones[end]
            up = (bound >> (self.levels - 1 - depth) & 1).astype(bool)
            below += np.where(up & (bound >> self.levels == 0), end - first - b + a, 0)
            first, end = np.where(up, zeros + a, first - a), np.where(up, zeros + b, end - b)
        return below

    def select(self, first: np.ndarray, end: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The value with ``number`` smaller ones in places ``first`` to ``end``."""
        value = np.zeros(len(first), np.int64)
        for depth, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            a, b = ones[first], ones[end]
            low = end - first - b + a
            up = number >= low
            value |= up.astype(np.int64) << (self.levels - 1 - depth)
            number = np.where(up, number - low, number)
            first, end = np.where(up, zeros + a, first - a), np.where(up, zeros + b, end - b)
        return value


def neighbouring_occurrences(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of ``symbols`` that occur again at most a block's length away.

    Blocks have the lengths 2, 4, 8, ... and start at multiples of these. Returns
    the lengths, the smaller place of each pair of nearest occurrences and how far the
    other one lies behind it.
    """
    n, length = len(symbols), 1
    rank = symbols.astype(np.int64)
    blocks: list[tuple[np.ndarray, ...]] = []
    while True:
        # Ranks start at 1, since a block that the end cuts off comes before all that are longer.
        key = (rank + 1) * (n + 1)
        key[:-length] += rank[length:] + 1
        length *= 2
        order = np.argsort(key)
        starts = np.flatnonzero(np.concatenate(([True], np.diff(key[order]) != 0)))
        sizes = np.diff(np.append(starts, n))
        if len(starts) == n:
            break
        rank = np.empty(n, np.int64)
        rank[order] = np.repeat(starts, sizes)
        times = np.empty(n, np.int64)
        times[order] = np.repeat(sizes, sizes)
        at = np.arange(0, n, length)
        at = at[times[at] > 1]
        blocks.append((np.full(len(at), length), at, rank[at], rank[at] + times[at]))
    if not blocks:
        return (np.empty(0, np.int64),) * 3
    length, at, first, end = (np.concatenate(c) for c in zip(*blocks))
    suffixes = ValueRanges(order)
    before = suffixes.count_below(first, end, np.maximum(at - length, 0))
    near = suffixes.count_below(first, end, at + length + 1) - before > 1
    length, at, first, end = length[near], at[near], first[near], end[near]
    own = suffixes.count_below(first, end, at)
    found = []
    for step in (-1, 1):
        there = (own + step >= 0) & (own + step < end - first)
        other = suffixes.select(first[there], end[there], own[there] + step)
        gap = np.abs(other - at[there])
        close = gap <= length[there]
        found.append((length[there][close], np.minimum(other, at[there])[close], gap[close]))
    return tuple(np.concatenate(c) for c in zip(*found))
