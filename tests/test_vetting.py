"""Decisions made after a date, and the evidence on candidates, on made-up rows."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np
import pytest

from tabkit.operators.l1_logistic import L1LogisticModel
from tabkit.plans.backtest import known_at, later_decisions
from tabkit.plans.model import TunedModel
from tabkit.plans.revisions import class_periods, classes_as_of, classes_at_dates
from tabkit.plans.vetting import candidate_evidence

ROWS = "rowid long, kepid long, koi_disposition string, koi_score double"


def test_only_rows_decided_after_the_date_are_tested(spark):
    cat = spark.createDataFrame([(1, 1, "CANDIDATE", 0.1), (2, 1, None, 0.1), (3, 1, "CONFIRMED", 0.1), (4, 1, "CANDIDATE", 0.1)], ROWS)
    moments = [datetime(year, 6, 1, tzinfo=timezone.utc) for year in (2015, 2016, 2017)]
    revs = [(1, 1, "CONFIRMED", 0.5, moments[1]), (2, 2, "FALSE POSITIVE", 0.5, moments[2]), (3, 3, "CANDIDATE", 0.5, moments[1]), (4, 4, "confirmed", 0.5, moments[2])]
    periods = class_periods(cat, spark.createDataFrame(revs, "revision_id long, rowid long, koi_disposition string, koi_score double, revised_at timestamp"))
    tested = [{tuple(r) for r in later_decisions(classes_as_of(periods, m), periods).collect()} for m in moments]
    assert tested == [{(1, 1.0), (2, 0.0)}, {(2, 0.0)}, set()]
    # Stored once for all dates, the catalogue shows the classes and scores of each.
    stored = cat.join(classes_at_dates(periods, moments), "rowid", "left")
    for i, moment in enumerate(moments):
        known = known_at(stored, i)
        assert known.columns == cat.columns
        assert {(r.rowid, r.koi_disposition, r.koi_score) for r in known.collect()} == {tuple(r) for r in classes_as_of(periods, moment).collect()}


def test_every_candidate_is_listed_with_its_evidence(spark):
    rows = [(1, 10, "CANDIDATE", 2.0), (2, 10, "CONFIRMED", 1.0), (3, 10, "CONFIRMED", None), (4, 20, "CANDIDATE", None), (5, 30, "FALSE POSITIVE", 0.0), (6, 40, "candidate", 0.0)]
    # Rows 1 and 5 share period and epoch; the stars 10 and 20 are half an arcminute apart.
    columns = (
        "double(if(rowid IN (1, 5), 3, rowid * 7)) AS koi_period", "130D AS koi_time0bk", "1D AS koi_depth",
        "double(if(kepid = 20, 10, kepid)) AS ra", "double(if(kepid = 20, 10 + 1 / 120, kepid)) AS dec",
        "0D AS koi_ror", "0D AS koi_ror_err1", "0D AS koi_ror_err2",
    )
    cat = spark.createDataFrame(rows, ROWS).selectExpr("*", *columns)
    tuned = TunedModel(["FALSE POSITIVE", "CONFIRMED"], ["koi_score"], [1e-5], [], 0, L1LogisticModel(np.array([1.0]), 0.0, 1e-5, ["koi_score"]))
    got = {r.rowid: tuple(r[1:]) for r in candidate_evidence(cat, cat, tuned).collect()}
    assert got == {1: (10, pytest.approx(1 / (1 + math.exp(-2))), 2, 1, 1), 4: (20, 0.5, 0, 0, 1)}
