"""Bootstrap intervals and stored summaries of deliveries, on made-up rows."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tabkit.operators import bootstrap
from tabkit.plans.drift import add_delivery, feature_drift


def weighted_auc(scores, labels, weights):
    pairs = (scores[:, None] > scores) + 0.5 * (scores[:, None] == scores)
    pos, neg = weights * labels, weights * (1 - labels)
    return pos @ pairs @ neg / (pos.sum() * neg.sum()) if pos.any() and neg.any() else None


def test_every_resample_has_its_exact_area(spark, monkeypatch):
    rng = np.random.default_rng(1)
    labels = (rng.uniform(size=300) < 0.3).astype(float)
    scores = np.round(labels * 0.2 + rng.uniform(size=300), 1)
    scores[:90] = 0.5  # one score that fills several tasks
    rows = [(i % 280, s, y) for i, (s, y) in enumerate(zip(scores.tolist(), labels.tolist()))]
    df = spark.createDataFrame(rows, "id long, score double, label double")
    drawn = {}
    monkeypatch.setattr(bootstrap, "CHUNK", 16)
    got = bootstrap.resampled_aucs(df, "score", "label", "id", 30)
    for r in df.selectExpr("id", "xxhash64(id) AS hash").distinct().collect():
        drawn[r.id] = bootstrap.key_weights(np.array([r.hash]), 30)[0].astype(float)
    weights = np.array([drawn[r[0]] for r in rows])
    assert np.allclose(got, [weighted_auc(scores, labels, w) for w in weights.T], rtol=1e-12)
    shuffled = df.repartition(13).orderBy("label")
    assert (bootstrap.resampled_aucs(shuffled, "score", "label", "id", 30) == got).all()


def test_interval_is_that_of_drawn_keys(spark):
    rng = np.random.default_rng(7)
    labels = (rng.uniform(size=400) < 0.4).astype(float)
    scores = labels * 0.8 + rng.normal(size=400)
    df = spark.createDataFrame(list(zip(range(400), scores.tolist(), labels.tolist())), "id long, score double, label double")
    auc, error, lower, upper = bootstrap.roc_auc_interval(df, "score", "label", "id").first()
    draws = [weighted_auc(scores, labels, np.bincount(rng.integers(0, 400, 400), minlength=400)) for _ in range(1500)]
    assert auc == pytest.approx(weighted_auc(scores, labels, np.ones(400)))
    assert error == pytest.approx(np.std(draws), rel=0.1)
    assert (lower, upper) == pytest.approx(tuple(np.quantile(draws, (0.025, 0.975))), abs=0.3 * error)
    for missing in (df.where("label = 1"), df.limit(0)):
        assert tuple(bootstrap.roc_auc_interval(missing, "score", "label", "id").first()) == (None,) * 4


def test_later_deliveries_extend_the_summaries(spark, tmp_path):
    rng = np.random.default_rng(4)
    stored, cells = str(tmp_path / "summaries"), defaultdict(list)
    for name, shift in (("d1", 0.0), ("d2", 0.4), (None, 0.0), ("d1", 0.0)):
        rows = [(i, name, float(v), int(v * 3), None) for i, v in enumerate(rng.normal(shift, 1, 3000))] + [(1, name, math.nan, None, None)]
        add_delivery(spark.createDataFrame(rows, "rowid long, koi_tce_delivname string, x double, k int, gone double"), stored)
        for row in rows:
            for column, value in zip(("x", "k", "gone"), row[2:]):
                cells[name, column].append(value)
    got = {(r.koi_tce_delivname, r.column_name): r for r in feature_drift(spark.read.parquet(stored)).collect()}
    assert set(got) == set(cells)
    for (name, column), values in cells.items():
        row = got[name, column]
        known = np.sort([v for v in values if v is not None and v == v])
        assert (row.n, row.n_missing) == (len(known), len(values) - len(known))
        if column == "gone":
            assert tuple(row[4:]) == (None,) * 4
            continue
        total = np.sort([v for (_, c), vs in cells.items() if c == column for v in vs if v is not None and v == v])
        share = [np.searchsorted(of, total, "right") / len(of) for of in (known, total)]
        assert row.drift == pytest.approx(np.abs(share[0] - share[1]).max(), abs=0.02)
        for q, p in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            assert q in known and (known < q).mean() <= p + 0.01 and (known <= q).mean() >= p - 0.01
