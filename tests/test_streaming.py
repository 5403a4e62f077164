"""Streaming jobs: a restart on the same checkpoint neither loses nor repeats files."""

from __future__ import annotations

import datetime

import pytest

from tabkit.sources.versions import current_folder
from tabkit.streaming import jobs


def test_class_counts_survive_a_restart(spark, tmp_path):
    schema = "rowid bigint, koi_disposition string"
    # Made-up catalogue rows, with a NULL class and a repeated row.
    first = [(1, "CONFIRMED"), (2, None), (2, None), (3, "CANDIDATE")]
    second = [(4, "CONFIRMED"), (5, None), (6, "confirmed")]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    df_schema = spark.createDataFrame(first, schema).schema
    stream_dir = f"{landing}/files"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(stream_dir)
    jobs.class_counts(spark, stream_dir, df_schema, out)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(stream_dir)
    jobs.class_counts(spark, stream_dir, df_schema, out)
    again = jobs.class_counts(spark, stream_dir, df_schema, out)
    got = {r["koi_disposition"]: r["count"] for r in again.collect()}
    assert got == {"CONFIRMED": 2, None: 3, "CANDIDATE": 1, "confirmed": 1}


def test_latest_revision_wins_however_late(spark, tmp_path):
    t = datetime.datetime
    schema = (
        "revision_id bigint, rowid bigint, kepoi_name string, koi_disposition string, koi_score double, "
        "source string, note string, revised_at timestamp, received_at timestamp"
    )
    # Made-up revisions: a late older one, a redelivery and a tie on revised_at.
    early = [
        (10, 1, None, "CANDIDATE", 0.5, "auto_vetter", None, t(2016, 1, 1), t(2016, 1, 1)),
        (11, 1, None, "CONFIRMED", 0.9, "review_team", None, t(2017, 1, 1), t(2017, 1, 2)),
        (20, 2, None, "FALSE POSITIVE", None, "auto_vetter", None, t(2016, 5, 5), t(2016, 5, 5)),
    ]
    late = [
        (9, 1, None, "FALSE POSITIVE", 0.1, "follow_up", None, t(2015, 1, 1), t(2018, 1, 1)),
        (11, 1, None, "CONFIRMED", 0.9, "review_team", None, t(2017, 1, 1), t(2017, 1, 2)),
        (21, 2, None, "CONFIRMED", 0.7, "follow_up", None, t(2016, 5, 5), t(2018, 2, 2)),
    ]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    frame = spark.createDataFrame(early, schema)
    frame.coalesce(1).write.parquet(landing)
    jobs.latest_disposition(spark, landing, frame.schema, out)
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(landing)
    got = {r["rowid"]: (r["revision_id"], r["koi_disposition"]) for r in jobs.latest_disposition(spark, landing, frame.schema, out).collect()}
    assert got == {1: (11, "CONFIRMED"), 2: (21, "CONFIRMED")}


def test_a_batch_that_stops_midway_loses_nothing(spark, tmp_path, monkeypatch):
    # Made-up catalogue rows in two deliveries; the second batch fails after its rows are stored.
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    frame = spark.createDataFrame([(1, "CONFIRMED"), (2, None)], "rowid bigint, koi_disposition string")
    frame.coalesce(1).write.parquet(landing)
    jobs.class_counts(spark, landing, frame.schema, out)
    frame.coalesce(1).write.mode("append").parquet(landing)

    def fail_late(batch):
        batch.write.mode("overwrite").parquet(f"{out}/batches/batch=1")
        raise OSError("stopped")

    with pytest.raises(Exception, match="stopped"):
        jobs.run(spark.readStream.schema(frame.schema).parquet(landing), fail_late, out)
    got = {r["koi_disposition"]: r["count"] for r in jobs.class_counts(spark, landing, frame.schema, out).collect()}
    assert got == {"CONFIRMED": 2, None: 2}


def test_revisions_count_once_and_late_ones_apart_over_restarts(spark, tmp_path):
    def at(day, hour=0):
        return datetime.datetime(2016, 1, day, hour, tzinfo=datetime.timezone.utc)

    schema = "revision_id bigint, rowid bigint, koi_disposition string, revised_at timestamp, received_at timestamp"
    # Made-up revisions; the first is delivered again after a restart, two are late, one by a second day's hour.
    first = [(1, 7, "CONFIRMED", at(1, 23), at(2, 5)), (2, 7, None, at(1, 1), at(5))]
    second = [first[0], (3, 8, "CONFIRMED", at(1, 2), at(2, 3)), (4, 8, "confirmed", at(2), at(3))]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for rows in (first, second):
        frame = spark.createDataFrame(rows, schema)
        frame.coalesce(1).write.mode("append").parquet(landing)
        jobs.revision_windows(spark, landing, frame.schema, out)
    got = {(r.day.day, r.koi_disposition): (r.n_on_time, r.n_late) for r in jobs.revision_windows(spark, landing, frame.schema, out).collect()}
    assert got == {(1, "CONFIRMED"): (1, 1), (1, None): (0, 1), (2, "confirmed"): (1, 0)}
    late = spark.read.parquet(current_folder(spark, f"{out}/late"))
    assert late.columns == frame.columns and {r.revision_id for r in late.collect()} == {2, 3}
