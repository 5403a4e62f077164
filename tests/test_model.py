"""The classifier: optimality of the fit, tuning laws and an exact save and reload."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabkit.operators.l1_logistic import fit_l1_logistic
from tabkit.plans import model
from tabkit.plans.catalogue import catalogue


@pytest.fixture(scope="module")
def prep(spark, data_root):
    # The smallest tables are close to separable, which makes the penalised fit slow to pin down.
    p = model.prepared(spark, os.path.join(data_root, "sf0.01"))
    yield p
    p.release()


def _violation(x, y, b, c, lam):
    s = x.std(axis=0, ddof=1)
    z = x @ b + c
    p = 0.5 * (1 + np.tanh(0.5 * z))
    g = (x * (p - y)[:, None]).mean(axis=0) / np.where(s > 0, s, 1.0)
    bs = b * s
    worst = np.where(bs != 0, np.abs(g + lam * np.sign(bs)), np.maximum(np.abs(g) - lam, 0.0))
    worst[s == 0] = 0.0
    return float(worst.max()), float(abs((p - y).mean()))


@pytest.mark.parametrize("lam", [1e-5, 1e-2, 1.0])
def test_fit_meets_the_optimality_conditions(prep, lam):
    rows = prep.train.select("features", "label").collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    fitted = fit_l1_logistic(prep.train, lam, feature_names=prep.feature_names)
    worst, intercept_gap = _violation(x, y, fitted.coefficients, fitted.intercept, lam)
    assert worst <= 1e-4 and intercept_gap <= 1e-6
    if lam == 1.0:
        assert not np.any(fitted.coefficients)


@pytest.fixture(scope="module")
def tuned(prep):
    return model.tune(prep, model.REG_GRID)


def test_cross_validation_laws(spark, tuned):
    metrics = {r["grid_index"]: r for r in model.tuning_metrics(spark, tuned).collect()}
    assert metrics[0]["mean_auc"] == 0.5
    assert metrics[1]["mean_auc"] > 0.5 and metrics[1]["is_best"] and not metrics[0]["is_best"]
    assert tuned.best.reg_param == 1e-5
    params = model.best_params_table(spark, tuned).first()
    assert (params["reg_param"], params["elastic_net_param"], params["max_iter"]) == (1e-5, 1.0, 300)


def test_saved_model_scores_exactly_as_before(spark, prep, tuned, tmp_path):
    path = str(tmp_path / "model")
    model.save_tuned(spark, tuned, path)
    model.save_tuned(spark, tuned, path)
    back = model.load_tuned(spark, path)
    assert back.feature_names == tuned.feature_names and back.labels == tuned.labels
    a = tuned.transform(prep.test).select("rowid", "probability").collect()
    b = back.transform(prep.test).select("rowid", "probability").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert back.mean_aucs == tuned.mean_aucs


def test_test_rows_are_scored_once_each(prep, tuned):
    scored = model.scored_rows(tuned, prep.test)
    assert scored.count() == prep.test.count()
    bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count()
    assert bad == 0


def test_constant_features_get_no_coefficient(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=600)
    y = (x + rng.normal(size=600) > 0).astype(float)
    rows = [([5777.3, float(a), 0.1], float(b)) for a, b in zip(x, y)]
    fitted = fit_l1_logistic(spark.createDataFrame(rows, "features array<double>, label double"), 1e-3, ["a", "b", "c"])
    assert fitted.coefficients[0] == 0 and fitted.coefficients[2] == 0 and fitted.coefficients[1] > 0.5


def test_an_unfinished_fit_raises(prep):
    with pytest.raises(RuntimeError, match="not finished"):
        fit_l1_logistic(prep.train, 1e-5, prep.feature_names, max_iter=2)


def test_tuning_jobs_report_every_grid_point(spark, small):
    sweep = sorted(model.regularization_sweep(spark, small).collect())
    assert [r["grid_index"] for r in sweep] == list(range(13)) and sweep[12]["mean_auc"] == 0.5
    assert sum(r["is_best"] for r in sweep) == 1
    held = sorted(model.holdout_validate(spark, small).collect())
    assert held[0]["auc"] == 0.5 and held[1]["auc"] > 0.5 and held[1]["is_best"]


def test_whole_job_and_candidate_scores(spark, small):
    report = model.train_evaluate_job(spark, small).first()
    assert report["tn"] + report["fp"] + report["fn"] + report["tp"] == report["n_test"]
    candidates = catalogue(spark, small).where("koi_disposition = 'CANDIDATE'").count()
    assert model.score_candidates(spark, small).where("probability between 0 and 1").count() == candidates


def test_importance_and_drift_describe_the_tuned_model(spark, data_root, small, tuned):
    ranked = model.feature_importance(spark, os.path.join(data_root, "sf0.01")).collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert [abs(r.weight) for r in ranked] == sorted((abs(r.weight) for r in ranked), reverse=True)
    assert {r.feature for r in ranked} == {n for n, c in zip(tuned.feature_names, tuned.best.coefficients) if c}

    drift = model.score_drift_by_delivery(spark, small).collect()
    raw = spark.read.parquet(f"{small}/koi_cumulative.parquet")
    assert {r.koi_tce_delivname: r.n_rows for r in drift} == {r.koi_tce_delivname: r["count"] for r in raw.groupBy("koi_tce_delivname").count().collect()}
    for r in drift:
        assert 0 <= r["min"] <= r.q25 <= r.median <= r.q75 <= r["max"] <= 1
