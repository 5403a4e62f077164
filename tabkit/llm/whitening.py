"""Whiten embedding vectors along their main directions.

Entries become whole numbers first, so sums, and with them the centred vectors, are
exact. The covariance matrix is never formed: its products with a few vectors are sums
over all rows, each one pass over packed blocks, and only such sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.jacobi_davidson import leading_eigenpairs
from tabkit.llm.storage import store
from tabkit.session import table

COMPONENTS = 8
#: Entries are counted in steps of 1 / SCALE, from OFFSET on.
SCALE, OFFSET = 1024, 100_000
BLOCK_ROWS = 4096


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``whole``, the entries of the column ``vector`` as whole numbers.

    Rows whose vector is null or has an entry that is no finite number are left out.
    """
    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return rows.where(entries.isNotNull() & finite).select("vec_id", F.transform(entries, lambda c: F.floor(c * SCALE) + OFFSET).alias("whole"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; where a list is shorter, zero entries follow."""
    sizes = np.diff(column.offsets.to_numpy())
    matrix = np.full((len(column), width), OFFSET, np.int64)
    matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return matrix


def _sum_over(blocks: DataFrame, summed: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of what ``summed`` gives for each block; as many numbers as that has reach the driver."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block, width in zip(*(c.to_pylist() for c in batch.columns)):
                part = summed(np.frombuffer(block, np.int64).reshape(-1, width)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    sums = blocks.mapInArrow(partial, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(sums.collect())])


@dataclass
class Whitening:
    """Directions, as columns, with the variance along each, and what is needed to centre a vector."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, whole: np.ndarray) -> np.ndarray:
        return (self.n * whole - self.sums) / self.n


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Find the ``components`` directions of greatest variance of all ``whole`` vectors.

    Directions without variance are left out. ``identity_error`` is by how much an
    entry of the whitened vectors' covariance differs from the identity at most.
    Returns None if there is no vector.
    """
    n, width = vectors.agg(F.count("*"), F.max(F.size("whole"))).first()
    if not n:
        return None

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = _matrix(batch.column(0).slice(start, BLOCK_ROWS), width)
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()]), pa.array([width], pa.int32())], ["block", "width"])

    if not width:
        return Whitening(n, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    blocks = store(vectors.select("whole").mapInArrow(pack, "block binary, width int"), "vector_blocks")
    sums = _sum_over(blocks, lambda whole: whole.sum(axis=0), "long")
    found = Whitening(n, sums, np.zeros(0), np.zeros((width, 0)), 0.0, 0.0)
    found.total_variance = float(_sum_over(blocks, lambda whole: np.square(found.centred(whole)).sum(keepdims=True))[0]) / n
    if not found.total_variance:
        return found

    def product(columns: np.ndarray) -> np.ndarray:
        def part(whole: np.ndarray) -> np.ndarray:
            centred = found.centred(whole)
            return centred.T @ (centred @ columns)

        return _sum_over(blocks, part).reshape(columns.shape) / n

    variances, directions = leading_eigenpairs(product, width, min(components, width))
    varied = variances > variances[0] * width * np.finfo(float).eps
    variances, directions = variances[varied], directions[:, varied]
    scaled = directions / np.sqrt(variances)

    def covariance(whole: np.ndarray) -> np.ndarray:
        whitened = found.centred(whole) @ scaled
        return whitened.T @ whitened

    identity = np.eye(len(variances))
    error = float(np.abs(_sum_over(blocks, covariance).reshape(identity.shape) / n - identity).max())
    return Whitening(n, sums, variances, directions, found.total_variance, error)


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` of every row with a ``whole`` vector.

    ``whitened`` has one entry per direction. ``deviation`` is the exact sum of
    squares of n times the vector less the sums, or null if that exceeds a long.
    """
    scaled = fitted.directions / np.sqrt(fitted.variances)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = fitted.n * _matrix(batch.column(1), len(fitted.sums)) - fitted.sums
            # Sums of long integers are exact if the true sum fits, whatever happens on the way.
            deviation = pa.array(np.square(apart).sum(axis=1), mask=np.square(apart.astype(float)).sum(axis=1) >= 2.0**63)
            whitened = apart / fitted.n @ scaled
            places = pa.array(np.arange(len(apart) + 1, dtype=np.int32) * whitened.shape[1])
            rows = pa.ListArray.from_arrays(places, pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, rows], ["vec_id", "deviation", "whitened"])

    ids = F.col("vec_id").cast("long").alias("vec_id")
    return vectors.select(ids, "whole").mapInArrow(apply, "vec_id long, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whiten all embeddings and return every row's coordinate along each of the eight main directions."""
    vectors = store(whole_vectors(table(spark, table_dir, "embeddings")), "whole_vectors")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit(vectors)
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], columns)
    shares = F.array(*(F.lit(float(v / fitted.total_variance)) for v in fitted.variances))
    rows = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
