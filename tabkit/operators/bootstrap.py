"""A bootstrap interval for the ROC area, from one pass over the rows in score order.

Every key gets a Poisson weight in each resample, drawn from a hash of the key and the
resample's number, so all its copies count equally often and the result depends
neither on partitioning nor on order. A stretch of rows in score order is summed
up by its weighted labels and ordered pairs; the sums of neighbouring stretches merge
exactly, also where a score goes on from one into the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.functions import col
from tabkit.operators.evaluate import roc_auc

RESAMPLES = 2000
#: Rows whose weights are in memory at a time.
CHUNK = 1024
_STRETCH = "place int, top double, bottom double, sums binary"


def _poisson_table(size: int = 1 << 16) -> np.ndarray:
    """Draws of a Poisson distribution with mean 1, each as often as its probability asks."""
    reached = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(reached, (np.arange(size) + 0.5) / size).astype(np.uint8)


_DRAWS = _poisson_table()


def key_weights(hashes: np.ndarray, resamples: int) -> np.ndarray:
    """How often each key, told by a 64-bit hash, is drawn in each resample; four draws from each mixed hash."""
    steps = np.arange(1, -(-resamples // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = hashes.astype(np.uint64)[:, None] + steps
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return _DRAWS[mixed.view(np.uint16)][:, :resamples]


@dataclass
class Stretch:
    """Rows with scores from ``top`` down to ``bottom``, summed per resample.

    ``sums`` has seven rows: positives, negatives, pairs in the right order, positives
    and negatives of the top score, and those of the bottom score. Ties count half.
    """

    top: float
    bottom: float
    sums: np.ndarray

    @classmethod
    def of(cls, scores: np.ndarray, positive: np.ndarray, weights: np.ndarray) -> Stretch:
        """``scores`` are falling."""
        starts = np.flatnonzero(np.concatenate(([True], scores[1:] != scores[:-1])))
        pos, neg = (np.add.reduceat(np.where(chosen[:, None], weights, 0), starts, axis=0, dtype=float) for chosen in (positive, ~positive))
        above = np.cumsum(pos, axis=0) - pos / 2
        return cls(scores[0], scores[-1], np.stack([pos.sum(0), neg.sum(0), (neg * above).sum(0), pos[0], neg[0], pos[-1], neg[-1]]))

    def merge(self, below: Stretch) -> Stretch:
        (p, n, pairs, tp, tn, bp, bn), (p2, n2, pairs2, tp2, tn2, bp2, bn2) = self.sums, below.sums
        pairs = pairs + pairs2 + n2 * p
        if self.bottom == below.top:
            pairs = pairs + (tp2 * bn - bp * tn2) / 2
            if self.top == self.bottom:
                tp, tn = tp + tp2, tn + tn2
            if below.top == below.bottom:
                bp2, bn2 = bp2 + bp, bn2 + bn
        return Stretch(self.top, below.bottom, np.stack([p + p2, n + n2, pairs, tp, tn, bp2, bn2]))


def resampled_aucs(df: DataFrame, score: str, label: str, key: str, resamples: int = RESAMPLES) -> np.ndarray:
    """The ROC area of every resample that has both labels. Rows need a score that is a number.

    Rows are sorted by score and key, so one score may fill several tasks. Seven numbers
    per task and resample reach the driver.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, total = 0, None
        for batch in batches:
            place, (hashes, scores, positive) = batch.column(0)[0].as_py(), (c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])
            for at in range(0, len(scores), CHUNK):
                part = slice(at, at + CHUNK)
                found = Stretch.of(scores[part], positive[part], key_weights(hashes[part], resamples))
                total = found if total is None else total.merge(found)
        if total is not None:
            values = ([place], [total.top], [total.bottom], [total.sums.tobytes()])
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (pa.int32(), pa.float64(), pa.float64(), pa.binary()))], names=["place", "top", "bottom", "sums"])

    rows = df.select(F.xxhash64(col(key)).alias("hash"), (col(score).cast("double") + 0.0).alias("score"), (col(label) == 1.0).alias("positive"))
    ordered = rows.repartitionByRange(F.desc("score"), "hash").sortWithinPartitions(F.desc("score"), "hash")
    found = sorted(ordered.select(F.spark_partition_id().alias("place"), "*").mapInArrow(summed, _STRETCH).collect())
    if not found:
        return np.empty(0)
    total = reduce(Stretch.merge, (Stretch(r.top, r.bottom, np.frombuffer(r.sums).reshape(7, -1)) for r in found))
    pos, neg, pairs = total.sums[:3]
    both = (pos > 0) & (neg > 0)
    return pairs[both] / (pos[both] * neg[both])


def roc_auc_interval(df: DataFrame, score: str, label: str, key: str, resamples: int = RESAMPLES) -> DataFrame:
    """One row ``auc, std_error, lower, upper``: the exact area and its 95% bootstrap interval over keys.

    All are NULL if a label is missing.
    """
    aucs = resampled_aucs(df, score, label, key, resamples)
    spread = (float(aucs.std(ddof=1)), *map(float, np.quantile(aucs, (0.025, 0.975)))) if len(aucs) > 1 else (None,) * 3
    known = F.col("auc").isNotNull()
    columns = (F.when(known, F.lit(v).cast("double")).alias(n) for n, v in zip(("std_error", "lower", "upper"), spread))
    return roc_auc(df, score, label).select("auc", *columns)
