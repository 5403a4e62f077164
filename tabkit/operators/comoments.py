"""Means and co-moments of many features in one pass.

Every task keeps, for the rows it has seen, their number, the mean of each feature and
the sums of products of the deviations from these means. Two such summaries merge
exactly into that of all their rows, so neither large values nor a small spread
around them lose digits, as plain sums of products would.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabkit.functions import col

# Summaries of single tasks are merged by so many tasks before the last merge.
MERGERS = 16
_SUMMARY = "n long, base array<double>, mean array<double>, comoments array<double>, low array<double>, high array<double>"


@dataclass
class Comoments:
    """Of ``n`` rows: each feature's mean, least and greatest value, and the matrix of co-moments.

    The mean is told from ``base``, one of the rows, so that means of large values
    that lie close together keep their digits.
    """

    n: int
    base: np.ndarray
    mean: np.ndarray
    comoments: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Comoments:
        apart = rows - rows[0]
        mean = apart.mean(axis=0)
        apart -= mean
        return cls(len(rows), rows[0], mean, apart.T @ apart, rows.min(axis=0), rows.max(axis=0))

    def merge(self, other: Comoments) -> Comoments:
        n, gap = self.n + other.n, (other.base - self.base) + (other.mean - self.mean)
        return Comoments(
            n,
            self.base,
            self.mean + gap * (other.n / n),
            self.comoments + other.comoments + np.outer(gap, gap) * (self.n * other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def correlations(self) -> np.ndarray:
        """Pearson correlation of every two features, NaN where one of them is constant."""
        spread = np.where(self.low < self.high, np.sqrt(np.diag(self.comoments)), np.nan)
        return np.clip(self.comoments / np.outer(spread, spread), -1, 1)


def _merged(summaries: Iterable[Comoments]) -> Comoments | None:
    total = None
    for one in summaries:
        total = one if total is None else total.merge(one)
    return total


def _to_batch(summary: Comoments | None) -> Iterator[pa.RecordBatch]:
    if summary is not None:
        arrays = (summary.base, summary.mean, summary.comoments.ravel(), summary.low, summary.high)
        yield pa.RecordBatch.from_arrays(
            [pa.array([summary.n]), *(pa.array([a], pa.list_(pa.float64())) for a in arrays)], ["n", "base", "mean", "comoments", "low", "high"]
        )


def _from_row(n: int, base: list, mean: list, comoments: list, low: list, high: list) -> Comoments:
    return Comoments(n, np.array(base), np.array(mean), np.array(comoments).reshape(len(mean), -1), np.array(low), np.array(high))


def comoments(df: DataFrame, features: str = "features") -> Comoments | None:
    """Co-moments of an ``array<double>`` column without missing values; None for an empty table."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = (b.column(0) for b in batches if b.num_rows)
        return _to_batch(_merged(Comoments.of(c.flatten().to_numpy().reshape(len(c), -1)) for c in full))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_batch(_merged(_from_row(*row.values()) for b in batches for row in b.to_pylist()))

    dealt = df.select(col(features)).mapInArrow(summarise, _SUMMARY).repartition(MERGERS)
    return _merged(_from_row(*row) for row in dealt.mapInArrow(combine, _SUMMARY).collect())
