"""L1-penalised binary logistic regression by distributed proximal Newton steps.

A fit minimises, over an intercept ``c`` and coefficients ``b``::

    mean_i log(1 + exp(-y'_i (c + b . x_i))) + reg_param * sum_j s_j |b_j|

with ``s_j`` the sample deviation of feature j over the fitted rows: pure L1
on the standardised scale, the intercept unpenalised, coefficients reported
on the original scale, and a feature with ``s_j = 0`` held at 0.

Many fits on folds of the same rows advance together: each pass over the rows
sums the loss, gradient and Hessian of every unfinished fit at the point it
wants to try next. Only those sums, as large as a model squared, reach the
driver, where each fit takes its next step.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.functions import col

Sums = tuple[float, np.ndarray, np.ndarray]  # mean loss, its gradient and Hessian


@dataclass(frozen=True)
class Problem:
    """One fit: its penalty, and the fold whose rows it must not see."""

    reg_param: float
    left_out: int | None = None


@dataclass
class L1LogisticModel:
    """A fitted binary logistic model: ``P(label = 1) = 1 / (1 + exp(-(c + b . x)))``."""

    coefficients: np.ndarray
    intercept: float
    reg_param: float
    feature_names: list[str] = field(default_factory=list)
    iterations: int = 0
    threshold: float = 0.5
    deviations: np.ndarray | None = None

    def margin(self, features: str | Column = "features") -> Column:
        """The margin ``c + b . x`` of an ``array<double>`` feature column, as a native expression."""
        f = col(features) if isinstance(features, str) else features
        terms = [F.lit(float(v)) * f[j] for j, v in enumerate(self.coefficients) if v != 0.0]
        total = F.lit(float(self.intercept))
        for t in terms:
            total = total + t
        return total

    def probability(self, features: str | Column = "features") -> Column:
        """The probability of label 1.0."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(features)))

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Add ``margin``, ``probability`` (of label 1.0) and ``prediction`` (1.0 above the threshold)."""
        m = self.margin(features)
        prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
        scored = df.withColumn("margin", m).withColumn("probability", prob)
        return scored.withColumn(
            "prediction", F.when(F.col("probability") > F.lit(self.threshold), 1.0).otherwise(0.0)
        )


@dataclass
class Moments:
    """Rows, share of label 1, and each feature's mean and sample deviation; 0 for a constant one."""

    n: int
    positive: float
    mean: np.ndarray
    deviation: np.ndarray


def _fold_moments(rows: DataFrame, d: int) -> list:
    """Per fold: its size, labels, and the mean, variance, least and greatest value of each feature."""
    figures = (("mean", F.avg), ("variance", F.var_pop), ("low", F.min), ("high", F.max))
    arrays = (F.array(*(f(F.col("features")[j]) for j in range(d))).alias(name) for name, f in figures)
    return rows.groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("positive"), *arrays).collect()


def _moments(folds: list, left_out: int | None) -> Moments:
    parts = [f for f in folds if f["fold"] != left_out]
    if not parts:
        raise ValueError("no rows to fit")
    n = np.array([[f["n"]] for f in parts], float)
    mean, variance, low, high = (np.array([f[c] for f in parts], float) for c in ("mean", "variance", "low", "high"))
    total = n.sum()
    middle = (n * mean).sum(0) / total
    squares = (n * (variance + (mean - middle) ** 2)).sum(0)
    deviation = np.where(low.min(0) == high.max(0), 0.0, np.sqrt(squares / max(total - 1, 1)))
    return Moments(int(total), sum(f["positive"] for f in parts) / total, middle, deviation)


def _measure(rows: DataFrame, scaling: Moments, points: np.ndarray, left_out: list[int | None]) -> np.ndarray:
    """Sums of loss, gradient and upper Hessian triangle at each point, from one pass over the rows."""
    active = scaling.deviation > 0
    mean, scale = scaling.mean[active], scaling.deviation[active]
    skipped = np.array([-1 if f is None else f for f in left_out])
    size = points.shape[1]
    upper = np.triu_indices(size)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(points), 1 + size + len(upper[0])))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)[:, active]
            y, fold = (batch.column(c).to_numpy(zero_copy_only=False)[:, None] for c in ("label", "fold"))
            z = np.column_stack((np.ones(len(x)), (x - mean) / scale))
            used = fold != skipped
            margin = z @ points.T
            p = 0.5 * (1.0 + np.tanh(0.5 * margin))
            sums[:, 0] += np.where(used, np.logaddexp(0.0, margin) - y * margin, 0.0).sum(0)
            sums[:, 1 : 1 + size] += (used * (p - y)).T @ z
            for own, weight in zip(sums, (used * p * (1.0 - p)).T):
                own[1 + size :] += ((z * weight[:, None]).T @ z)[upper]
        yield pa.RecordBatch.from_pydict({"point": pa.array(range(len(points)), pa.int32()), "sums": pa.array(list(sums))})

    partial = rows.mapInArrow(add_up, "point int, sums array<double>")
    cells = partial.select("point", F.posexplode("sums").alias("place", "x"))
    total = np.zeros((len(points), 1 + size + len(upper[0])))
    for r in cells.groupBy("point", "place").agg(F.sum("x").alias("x")).collect():
        total[r["point"], r["place"]] = r["x"]
    return total


def _unpack(sums: np.ndarray, n: int, size: int) -> Sums:
    hessian = np.zeros((size, size))
    hessian[np.triu_indices(size)] = sums[1 + size :]
    hessian += np.triu(hessian, 1).T
    return sums[0] / n, sums[1 : 1 + size] / n, hessian / n


def _quadratic_minimum(slope: np.ndarray, hessian: np.ndarray, weights: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Minimise ``slope . u + u' hessian u / 2 + weights . |u|`` from ``start``.

    The terms that are not zero are solved for at once, given their signs. If
    some change sign on the way, the best of the points where one is zero is
    taken. Then the zero term with the steepest slope joins, until none gains.
    """
    size = len(start)
    curved = hessian + 1e-12 * max(np.trace(hessian), 1e-300) / size * np.eye(size)
    u, sign = start.copy(), np.sign(start)
    active, settled = (u != 0) | (weights == 0), False
    for _ in range(50 * size):
        if settled:
            steepness = slope + curved @ u
            gain = np.where(active, 0.0, np.abs(steepness) - weights)
            best = int(gain.argmax())
            if gain[best] <= 1e-13:
                break
            active[best], sign[best] = True, -np.sign(steepness[best])
        on = np.flatnonzero(active)
        goal = np.zeros(size)
        goal[on] = np.linalg.solve(curved[np.ix_(on, on)], -(slope + weights * sign)[on])
        crossing = np.flatnonzero((u * goal < 0) & (weights > 0))
        points = np.vstack((u + (u[crossing] / (u - goal)[crossing])[:, None] * (goal - u), goal))
        points[np.arange(len(crossing)), crossing] = 0.0
        values = points @ slope + ((points @ curved) * points).sum(1) / 2 + np.abs(points) @ weights
        u = points[values.argmin()]
        settled = np.array_equal(np.sign(u)[weights > 0], np.where(active, sign, 0.0)[weights > 0])
        sign, active = np.sign(u), (u != 0) | (weights == 0)
    return u


def _violation(theta: np.ndarray, gradient: np.ndarray, weights: np.ndarray) -> float:
    """Largest breach of the optimality conditions: a gradient of at most the weight at 0, else of exactly minus it by sign."""
    fixed = (theta != 0) | (weights == 0)
    return float(np.where(fixed, np.abs(gradient + weights * np.sign(theta)), np.abs(gradient) - weights).max())


def _solve(start: np.ndarray, weights: np.ndarray, free: np.ndarray, tol: float, max_iter: int) -> Generator[np.ndarray, Sums, tuple[np.ndarray, int]]:
    """Newton steps of one fit: yields the points to measure, returns the optimum and the steps taken.

    Only the ``free`` terms move. Raises RuntimeError if the optimum is not reached.
    """
    theta = start
    loss, gradient, hessian = yield theta
    for steps in range(max_iter):
        breach = _violation(theta[free], gradient[free], weights[free])
        if breach <= tol:
            return theta, steps
        own = hessian[np.ix_(free, free)]
        target = theta.copy()
        target[free] = _quadratic_minimum(gradient[free] - own @ theta[free], own, weights[free], theta[free])
        move = target - theta
        gain = float(gradient @ move + weights @ (np.abs(target) - np.abs(theta)))
        current, part = loss + float(weights @ np.abs(theta)), 1.0
        while True:
            trial = theta + part * move
            loss, gradient, hessian = yield trial
            if loss + weights @ np.abs(trial) <= current + 1e-4 * part * gain + 1e-13 * abs(current):
                theta = trial
                break
            part /= 2
            if part < 1e-10:
                raise RuntimeError(f"the fit is stuck {breach:.1e} from the optimality conditions")
    raise RuntimeError(f"the fit is not finished after {max_iter} steps")


def fit_l1_logistic_grid(
    df: DataFrame,
    problems: Sequence[Problem],
    feature_names: Sequence[str],
    features: str = "features",
    label: str = "label",
    fold: str | None = None,
    tol: float = 1e-5,
    max_iter: int = 300,
    start: L1LogisticModel | None = None,
) -> list[L1LogisticModel]:
    """Fit all ``problems`` on ``(features array<double>, label 0/1, fold)`` rows together.

    ``fold`` names a column of non-negative integers, needed only by problems
    that leave a fold out. Every fit ends when its optimality conditions hold
    within ``tol * 1e-4`` on the standardised scale; one that takes over
    ``max_iter`` steps raises RuntimeError. ``start`` is a fit on similar rows.
    Persist ``df``: each step reads it once.
    """
    number = F.lit(0) if fold is None else col(fold)
    rows = df.select(col(features).alias("features"), col(label).cast("double").alias("label"), number.cast("int").alias("fold"))
    folds = _fold_moments(rows, len(feature_names))
    scaling = _moments(folds, None)
    own = [_moments(folds, p.left_out) for p in problems]
    active = scaling.deviation > 0
    mean, scale = scaling.mean[active], scaling.deviation[active]

    solvers = []
    for problem, moments in zip(problems, own):
        theta = np.zeros(1 + len(scale))
        free = np.append(True, moments.deviation[active] > 0)
        if start is not None:
            theta[1:] = np.where(free[1:], start.coefficients[active] * scale, 0.0)
            theta[0] = start.intercept + float(start.coefficients[active] @ mean)
        elif 0 < moments.positive < 1:
            theta[0] = math.log(moments.positive / (1 - moments.positive))
        weights = problem.reg_param * np.append(0.0, moments.deviation[active] / scale)
        solvers.append(_solve(theta, weights, free, tol * 1e-4, max_iter))

    trials, fitted = {i: next(s) for i, s in enumerate(solvers)}, {}
    while trials:
        order = list(trials)
        sums = _measure(rows, scaling, np.array([trials[i] for i in order]), [problems[i].left_out for i in order])
        for i, found in zip(order, sums):
            try:
                trials[i] = solvers[i].send(_unpack(found, own[i].n, 1 + len(scale)))
            except StopIteration as finished:
                fitted[i] = finished.value
                del trials[i]

    models = []
    for i, problem in enumerate(problems):
        theta, steps = fitted[i]
        beta = np.zeros(len(feature_names))
        beta[active] = theta[1:] / scale
        intercept = float(theta[0] - theta[1:] @ (mean / scale))
        models.append(L1LogisticModel(beta, intercept, float(problem.reg_param), list(feature_names), steps, deviations=own[i].deviation))
    return models


def fit_l1_logistic(df: DataFrame, reg_param: float, feature_names: Sequence[str], **options) -> L1LogisticModel:
    """One fit on all rows; ``options`` as in ``fit_l1_logistic_grid``."""
    return fit_l1_logistic_grid(df, [Problem(reg_param)], feature_names, **options)[0]
