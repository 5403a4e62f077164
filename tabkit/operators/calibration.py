"""How far predicted probabilities can be read as shares, and a curve that corrects them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.functions import col

# Probabilities are counted in so many steps of equal width before a curve is fitted.
STEPS = 1000


def _step(probability: Column, steps: int) -> Column:
    """Number of the step from k / steps up to (k + 1) / steps; 1 belongs to the last one."""
    return F.least(F.floor(probability * steps), F.lit(steps - 1)).cast("int")


def calibration_bands(df: DataFrame, probability: str = "probability", label: str = "label", bands: int = 10) -> DataFrame:
    """Per band of equal width with rows in it: ``band, n_rows, mean_probability, positive_share``."""
    return df.groupBy(_step(col(probability), bands).alias("band")).agg(
        F.count("*").alias("n_rows"), F.avg(col(probability)).alias("mean_probability"), F.avg((col(label) == 1.0).cast("double")).alias("positive_share")
    )


@dataclass
class MonotoneCurve:
    """A share of positives for each step of the probability, never falling."""

    shares: np.ndarray

    def calibrated(self, probability: Column) -> Column:
        """The share of positives to expect at a predicted probability."""
        return F.get(F.array(*(F.lit(float(s)) for s in self.shares)), _step(probability, len(self.shares)))


def pool_violators(shares: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The never falling values closest to ``shares`` by weighted squares."""
    pools: list[tuple[float, float, int]] = []  # weighted sum, weight, number of values
    for share, weight in zip(shares, weights):
        pool = (share * weight, weight, 1)
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = tuple(a + b for a, b in zip(pools.pop(), pool))
        pools.append(pool)
    return np.repeat([total / weight for total, weight, _ in pools], [size for *_, size in pools])


def fit_monotone_curve(df: DataFrame, probability: str = "probability", label: str = "label", steps: int = STEPS) -> MonotoneCurve:
    """Fit the share of positives as a never falling function of the predicted probability.

    One grouped count over the rows; at most ``steps`` counts reach the driver. A step
    without rows takes a value between those of its neighbours. Without any rows,
    probabilities stay as they are.
    """
    counts = df.where(col(probability).isNotNull()).groupBy(_step(col(probability), steps).alias("step")).agg(
        F.count("*").alias("n"), F.avg((col(label) == 1.0).cast("double")).alias("share")
    )
    found = np.array(sorted(map(tuple, counts.collect())), float).reshape(-1, 3)
    if not len(found):
        return MonotoneCurve((np.arange(steps) + 0.5) / steps)
    return MonotoneCurve(np.interp(np.arange(steps), found[:, 0], pool_violators(found[:, 2], found[:, 1])))
