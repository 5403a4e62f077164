"""Eigenpairs and whitened vectors against dense computations over small made-up vectors."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from tabkit.llm.jacobi_davidson import leading_eigenpairs
from tabkit.llm.whitening import fit, whiten, whole_vectors

VECTORS = "vec_id long, embedding array<float>, whitened string, n int"


@pytest.mark.parametrize("size,wanted", [(1, 1), (5, 5), (40, 4), (300, 8)])
def test_eigenpairs_are_exact_to_double_precision(size, wanted):
    rng = np.random.default_rng(size)
    basis = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = np.sort(rng.uniform(0, 10, size))[::-1] + 5
    values[0] = 500
    matrix = basis * values @ basis.T
    found, vectors = leading_eigenpairs(lambda v: matrix @ v, size, wanted)
    assert np.allclose(found, values[:wanted], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11
    assert np.abs(vectors.T @ vectors - np.eye(wanted)).max() < 1e-12


def test_whitened_vectors_match_a_dense_computation(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((120, 12)) * np.arange(1, 13) / 5).astype(np.float32)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(good)] + [(None, good[0].tolist(), "x", 1), (5, good[5].tolist(), "x", 1)]
    odd = [None, [None] * 12, [math.nan] * 12, [1.0] * 11 + [math.inf], [-math.inf] * 12]
    vectors = whole_vectors(spark.createDataFrame(rows + [(900 + i, v, "x", 1) for i, v in enumerate(odd)], VECTORS))
    fitted = fit(vectors, 4)
    got = whiten(vectors, fitted).collect()
    whole = np.array([[math.floor(1024 * c) + 100_000 for c in map(float, r[1])] for r in rows])
    centred = whole - whole.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    assert fitted.n == len(got) == len(rows) and np.allclose(fitted.variances, values[::-1][:4], rtol=1e-11)
    assert fitted.total_variance == pytest.approx(values.sum()) and fitted.identity_error < 1e-9
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    by_id = {r[0]: (e, w) for r, e, w in zip(rows, expected, whole)}
    sums = whole.sum(axis=0)
    for row in got:
        coordinates, entries = by_id[row.vec_id]
        assert np.allclose(np.abs(row.whitened), np.abs(coordinates), atol=1e-9)
        assert row.deviation == sum(int(Fraction(len(rows) * int(c) - int(s)) ** 2) for c, s in zip(entries, sums))


def test_vectors_without_variance_or_length(spark):
    def fitted(vectors):
        return fit(whole_vectors(spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], VECTORS)))

    assert fitted([]) is None and fitted([None]) is None
    assert len(fitted([[1.0, 2.0]] * 3).variances) == 0 and len(fitted([[], []]).variances) == 0
    line = fitted([[1.0, 2.0], [2.0, 2.0], [4.0]])  # a missing entry counts as zero
    assert len(line.variances) == 2 and line.sums.tolist() == [300_000 + 7 * 1024, 300_000 + 4 * 1024]
