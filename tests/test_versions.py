"""Published tables: a stopped run leaves the earlier version, a rerun gives the same table."""

from __future__ import annotations

import pytest

from tabkit.plans import revisions
from tabkit.sources import versions


def test_a_stopped_merge_leaves_the_earlier_catalogue(spark, tmp_path, monkeypatch):
    # Made-up catalogue with a stored copy, and revisions of a known and an unknown row.
    cat = spark.createDataFrame([(1, "CANDIDATE", 0.2), (1, "CANDIDATE", 0.2), (2, "CONFIRMED", 0.9)], "rowid long, koi_disposition string, koi_score double")
    revs = spark.createDataFrame(
        [(7, 1, "CONFIRMED", None, 5), (8, 3, "CONFIRMED", 0.5, 6)],
        "revision_id long, rowid long, koi_disposition string, koi_score double, revised_at long",
    )
    table = str(tmp_path / "catalogue")
    assert versions.current_folder(spark, table) is None
    first = sorted(map(tuple, revisions.store_merged(cat, revs, table).collect()))
    assert first == [(1, "CONFIRMED", None), (2, "CONFIRMED", 0.9)]
    before = versions.current_folder(spark, table)

    def stop(folder):
        cat.write.parquet(folder)
        raise OSError("stopped")

    with pytest.raises(OSError):
        versions.publish(spark, table, stop)
    assert versions.current_folder(spark, table) == before
    again = revisions.store_merged(spark.read.parquet(before), revs, table)
    assert sorted(map(tuple, again.collect())) == first
    assert versions.current_folder(spark, table) != before
