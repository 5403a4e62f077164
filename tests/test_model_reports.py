"""Co-moments, calibration and models kept side by side."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabkit.operators.calibration import calibration_bands, fit_monotone_curve, pool_violators
from tabkit.operators.comoments import comoments
from tabkit.operators.l1_logistic import L1LogisticModel
from tabkit.plans.model import TunedModel
from tabkit.plans.model_store import load_model, save_model
from tabkit.plans.retraining import compare_models


def frame(spark, rows):
    return spark.createDataFrame([(r.tolist(),) for r in rows], "features array<double>")


def test_comoments_are_stable_for_large_and_tightly_spread_values(spark):
    rng = np.random.default_rng(1)
    small = rng.integers(-50, 50, (900, 4)) / 64.0
    small[:, 1] += small[:, 0]
    shifted = small + np.array([1e12, -1e9, 0, 5])  # exact in double precision
    rows = np.column_stack([shifted, np.full(900, 0.1)])
    found = comoments(frame(spark, rows).repartition(40))
    assert found.n == 900 and np.allclose(found.comoments[:4, :4], 900 * np.cov(small.T, bias=True), rtol=1e-9, atol=1e-6)
    correlations = found.correlations()
    assert np.allclose(correlations[:4, :4], np.corrcoef(small.T), atol=1e-9)
    assert np.isnan(correlations[4]).all() and np.isnan(correlations[:, 4]).all()
    assert comoments(frame(spark, rows).limit(0)) is None


def test_monotone_curve_is_the_closest_one():
    rng = np.random.default_rng(3)
    levels = np.linspace(0, 1, 11)
    for _ in range(20):
        shares, weights = rng.choice(levels, 4), rng.integers(1, 5, 4).astype(float)
        fitted = pool_violators(shares, weights)
        assert (np.diff(fitted) >= -1e-12).all()
        least = min(((np.array(c) - shares) ** 2 @ weights for c in itertools.combinations_with_replacement(levels, 4)))
        assert (fitted - shares) ** 2 @ weights <= least + 1e-12


def test_calibration_corrects_scores_that_are_too_sure(spark):
    rng = np.random.default_rng(5)
    true = rng.uniform(size=6000)
    said = np.clip(true * 2 - 0.5, 0, 1)
    labels = (rng.uniform(size=6000) < true).astype(float)
    rows = spark.createDataFrame(list(zip(said.tolist(), labels.tolist())), "probability double, label double")
    bands = {r.band: r for r in calibration_bands(rows).collect()}
    assert set(bands) == set(range(10)) and sum(b.n_rows for b in bands.values()) == 6000
    top = said >= 0.9
    assert bands[9].n_rows == top.sum() and bands[9].positive_share == pytest.approx(labels[top].mean())
    curve = fit_monotone_curve(rows, steps=50)
    corrected = rows.select(curve.calibrated(F.col("probability")).alias("probability"), "label")
    assert all(abs(b.mean_probability - b.positive_share) < 0.05 for b in calibration_bands(corrected).collect() if b.n_rows > 200)
    assert fit_monotone_curve(rows.limit(0), steps=4).shares.tolist() == [0.125, 0.375, 0.625, 0.875]


def tuned(labels, names, coefficients):
    return TunedModel(labels, names, [1e-5], [[0.5] * 3], 0, L1LogisticModel(np.array(coefficients), 0.0, 1e-5, names))


def test_models_are_replaced_one_by_one_and_compared_on_the_same_rows(spark, tmp_path):
    store = str(tmp_path)
    save_model(spark, store, "stored", tuned(["FALSE POSITIVE", "CONFIRMED"], ["koi_score"], [2.0]))
    folder = save_model(spark, store, "revised", tuned(["FALSE POSITIVE", "CONFIRMED"], ["koi_score"], [1.0]))
    # Retrained on other columns, and with CONFIRMED as the commoner class.
    assert save_model(spark, store, "revised", tuned(["CONFIRMED", "FALSE POSITIVE"], ["koi_depth", "koi_score"], [3.0, 0.0])) != folder
    models = {n: load_model(spark, store, n) for n in ("stored", "revised")}
    assert models["stored"].best.coefficients.tolist() == [2.0] and models["revised"].best.coefficients.tolist() == [3.0, 0.0]
    with pytest.raises(KeyError):
        load_model(spark, store, "other")
    rows = [(1, "CONFIRMED", 1.0, 2.0), (2, "FALSE POSITIVE", -1.0, 1.0), (3, "CONFIRMED", None, -1.0), (4, "FALSE POSITIVE", -2.0, None)]
    ratio = ("0D AS koi_ror", "0D AS koi_ror_err1", "0D AS koi_ror_err2")
    df = spark.createDataFrame(rows, "rowid long, koi_disposition string, koi_score double, koi_depth double").selectExpr("*", *ratio)
    got = {r.model: tuple(r[1:]) for r in compare_models(df, models).collect()}
    # By depth, row 3 is the likeliest planet, then 4, 2 and 1.
    assert got == {"stored": (4, 1.0, 0.75), "revised": (4, 0.5, 0.75)}
    assert {tuple(r) for r in compare_models(df.limit(0), models).collect()} == {("stored", 0, None, None), ("revised", 0, None, None)}
