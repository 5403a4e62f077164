"""Validity periods of classes: gaps, overlaps, ties and the state at a given time."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

from tabkit.operators.table import dedup_on_key
from tabkit.plans.revisions import class_history, class_periods, classes_as_of, latest_per_row, merge_latest_revisions
from tabkit.plans.catalogue import catalogue
from tabkit.plans.revisions import revisions

START = datetime(2016, 1, 1, tzinfo=timezone.utc)


def day(n):
    return START + timedelta(days=n)


def test_periods_of_late_tied_and_repeated_revisions(spark):
    cat = spark.createDataFrame([(1, "A", 0.1), (1, "A", 0.1), (2, None, None)], "rowid long, koi_disposition string, koi_score double")
    # In order of arrival: the revision of day 3 comes late, two are of one moment, one is delivered twice, one is of an unknown row.
    revs = [(7, 1, "C", 0.3, day(9)), (5, 1, "B", 0.2, day(3)), (8, 1, "D", None, day(9)), (8, 1, "D", None, day(9)), (9, 4, "X", 1.0, day(1))]
    delivered = spark.createDataFrame(revs, "revision_id long, rowid long, koi_disposition string, koi_score double, revised_at timestamp")
    periods = class_periods(cat, delivered)
    found = {(r.rowid, r.koi_disposition, r.koi_score) for r in periods.where("valid_to IS NULL").collect()}
    assert periods.count() == 4 and found == {(1, "D", None), (2, None, None)}
    for moment, classes in ((day(0), {(1, "A"), (2, None)}), (day(3), {(1, "B"), (2, None)}), (day(8), {(1, "B"), (2, None)}), (day(9), {(1, "D"), (2, None)})):
        assert {(r.rowid, r.koi_disposition) for r in classes_as_of(periods, moment).collect()} == classes


def test_stored_periods_join_up_and_end_in_the_current_class(spark, small):
    periods = defaultdict(list)
    for r in class_history(spark, small).collect():
        periods[r.rowid].append(r)
    for rows in periods.values():
        rows.sort(key=lambda r: (r.valid_from is not None, r.valid_from))
        assert rows[0].valid_from is None and rows[-1].valid_to is None
        assert all(a.valid_to == b.valid_from for a, b in zip(rows, rows[1:]))
    merged = merge_latest_revisions(catalogue(spark, small), revisions(spark, small)).select("rowid", "koi_disposition", "koi_score")
    assert {tuple(r[:3]) for rows in periods.values() for r in rows if r.valid_to is None} == {tuple(r) for r in merged.collect()}
    assert latest_per_row(revisions(spark, small)).count() >= sum(len(rows) > 1 for rows in periods.values())


def test_copies_of_wide_rows_are_dropped_before_the_shuffle(spark):
    rows = [(k, f"row {k}", None if k == 2 else 0.5) for k in (1, 2, 3, None) for _ in range(1 if k == 3 else 40)]
    df = spark.createDataFrame(rows, "`a.key` long, text string, x double").repartition(4)
    once = dedup_on_key(df, "a.key", wide=True)
    assert once.columns == df.columns and sorted(map(str, once.collect())) == sorted(map(str, df.distinct().collect()))
    assert dedup_on_key(df.limit(0), "a.key", wide=True).count() == 0
    shuffled = once._jdf.queryExecution().sparkPlan().toString()
    assert "Partial" in shuffled and "Aggregate" not in shuffled
