"""Text and CSV files that many tasks write together, on made-up rows."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from tabkit.sources import files


def test_one_csv_file_is_written_by_many_tasks(spark, tmp_path):
    out = str(tmp_path / "out")
    df = spark.range(0, 5000, 1, 7).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit('é, "'), "id")).alias("text"))
    for _ in range(2):  # the second run replaces the first one's file
        files.write_csv(df, out, single_file=True)
    (name,) = (f for f in os.listdir(out) if f.endswith(".csv"))
    with open(f"{out}/{name}", encoding="utf-8") as file:
        lines = file.read().splitlines()
    assert lines[0] == "id,text" and len(lines) == 5001 and os.listdir(tmp_path) == ["out"]
    back = files.read_csv(spark, out, schema=df.schema, comment=None)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    files.write_csv(df.limit(0), out, single_file=True)
    assert files.read_csv(spark, out).columns == ["id", "text"] and files.read_csv(spark, out).count() == 0


def test_no_task_takes_all_rows_of_a_single_csv_file(spark, tmp_path):
    df = spark.range(0, 4000, 1, 8)
    group = "single-csv-file"
    spark.sparkContext.setJobGroup(group, group)
    try:
        files.write_csv(df, str(tmp_path / "out"), single_file=True)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup(group) for s in status.getJobInfo(j).stageIds]
    assert sum(s.numTasks == 8 for s in stages) == 2  # one writes the parts, one puts them in place


def test_text_files_keep_odd_names_and_lines(spark, tmp_path):
    # Made-up names and lines: folders, signs with a meaning in paths, an accent, a name like a hidden file, blank lines.
    names = ["docs/a b.md", "x=1%2F#?.txt", "é:[1]{2}^'*\"\\.md", ".hidden", "_name", "12"]
    rows = [(n, i + 1, line) for n in names for i, line in enumerate(["", "  é ", "b\tc", "last"])]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    out = str(tmp_path / "out")
    files.write_text_files(df.repartition(5), out)
    assert sorted(map(tuple, files.read_numbered_lines(spark, out).collect())) == sorted(rows)
    files.write_text_files(df.where("path = '12'"), out, mode="overwrite")
    assert files.read_numbered_lines(spark, out).count() == 4


def test_small_and_large_text_files_are_read_alike(spark, tmp_path, monkeypatch):
    # Made-up lines: carriage returns, blank lines, a name with a plus sign and one that looks like a number.
    rows = [(n, i + 1, line) for n, k in (("a+b.md", 3), ("007", 400)) for i, line in enumerate(["", "x  y\r", "é\r\r", " "] * k)]
    out = str(tmp_path / "out")
    files.write_text_files(spark.createDataFrame(rows, "path string, line_no long, line string"), out)
    expected = sorted((n, i, line.removesuffix("\r")) for n, i, line in rows)
    for limit in (0, 100, 1 << 20):  # all files as lines, only the larger one, none
        monkeypatch.setattr(files, "WHOLE_FILE_BYTES", limit)
        assert sorted(map(tuple, files.read_numbered_lines(spark, out).collect())) == expected
        assert sorted(r.line for r in files.read_lines(spark, out).collect()) == sorted(line for _, _, line in rows)


def test_lines_of_plain_and_compressed_files(spark, tmp_path):
    # Made-up files: no newline at the end, nothing at all, a byte order mark, compressed text.
    for name, content in (("a.txt", b"one\n\ntwo"), ("b.txt", b""), ("c.txt", "\ufeffthree\n\n".encode()), ("d.txt.gz", gzip.compress(b"four\n"))):
        (tmp_path / name).write_bytes(content)
    assert sorted(r.line for r in files.read_lines(spark, str(tmp_path)).collect()) == ["", "", "four", "one", "three", "two"]


def test_listing_many_folders_takes_few_tasks(spark, tmp_path):
    out = str(tmp_path / "out")
    files.write_text_files(spark.range(300).selectExpr("concat('f', id) AS path", "1L AS line_no", "'x' AS line"), out)
    before, group = spark.conf.get(files._LISTING_TASKS), "listing"
    for read in (files.read_lines, files.read_numbered_lines):
        spark.sparkContext.setJobGroup(group, group)
        try:
            df = read(spark, out)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert df.count() == 300
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup(group) for s in status.getJobInfo(j).stageIds]
    assert stages and all(s.numTasks <= 64 for s in stages) and spark.conf.get(files._LISTING_TASKS) == before
