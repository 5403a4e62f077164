"""Hand-sized cases for the rules that the oracles do not pin down, with odd rows included."""

from __future__ import annotations

import datetime
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import rows_of
from tabkit.operators import clean, evaluate, features, profile, text
from tabkit.plans import cleaning
from tabkit.plans.catalogue import catalogue, learnable_rows
from tabkit.sources import exports, files


def test_words_follow_single_space_splitting(spark):
    # Made-up lines: empty, only spaces, leading/double/trailing spaces, a tab, a CR line end.
    lines = ["", "   ", " a  b ", "a\tb c", "x\r", "Été, ok!"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [r["word"] for r in text.tokenize(df).orderBy("position").collect()]
    expected = []
    for l in lines:
        l = l[:-1] if l.endswith("\r") else l
        if l == "":
            expected.append("")
        elif l.strip(" ") == "":
            continue
        else:
            expected.extend(l.rstrip(" ").split(" "))
    assert sorted(got) == sorted(expected)
    counts = {r["word"]: r["count"] for r in text.word_count(df).collect()}
    assert counts[""] == 3 and counts["a"] == 1 and counts["a\tb"] == 1 and counts["x"] == 1


def test_constant_columns_count_null_as_a_value(spark):
    rows = [(1, None, 1.0, None, 0.0, float("nan")), (1, None, None, 2, -0.0, float("nan"))]
    df = spark.createDataFrame(rows, "a int, b string, c double, d int, e double, f double")
    assert sorted(clean.constant_columns(df)) == ["a", "b", "e", "f"]
    assert clean.constant_columns(df.limit(0)) == []


def test_constant_columns_of_a_stored_table(spark, tmp_path):
    late = F.col("id") == clean.FIRST_ROWS + 500  # one row beyond those that are looked at first
    nan, nothing, day = F.lit(float("nan")), F.lit(None), F.lit("2012-01-31")
    table = spark.range(0, clean.FIRST_ROWS + 1000, 1, 3).select(
        nan.alias("nan"), nothing.cast("int").alias("null"), F.lit(1 << 40).alias("long"), day.cast("date").alias("date"), day.cast("timestamp").alias("time"),
        F.when(F.col("id") % 2 == 0, 0.0).otherwise(-0.0).alias("zero.s"), F.lit("").alias("text"), F.array(F.lit(1)).alias("list"),
        F.when(late, nothing).otherwise(nan).alias("late null"), F.when(late, 1.0).alias("late value"), F.when(late, nan).otherwise(0.0).alias("late nan"),
        F.when(late, "a ").otherwise("a").alias("late space"), F.when(late, F.array()).otherwise(F.array(F.lit(1))).alias("late list"), "id",
    )
    table.write.parquet(str(tmp_path / "table"))
    stored = spark.read.parquet(str(tmp_path / "table"))
    constant = ["nan", "null", "long", "date", "time", "zero.s", "text", "list"]
    assert clean.constant_columns(stored, stored=True) == clean.constant_columns(stored) == constant
    assert clean.constant_columns(stored.select("id", "late nan"), stored=True) == clean.constant_columns(stored, [], stored=True) == []
    assert clean.constant_columns(stored.where("id < 0"), stored=True) == []
    assert clean.drop_constant_columns(stored, ["text"], stored=True).columns == ["text", *stored.columns[len(constant):]]


def test_fill_is_typed_and_idempotent(spark):
    day = datetime.date(2010, 1, 2)
    rows = [(None, None, float("nan"), None, None), (3, "  ", 1.5, "x", day)]
    df = spark.createDataFrame(rows, "i int, s string, d double, t string, v date")
    once = clean.fill_missing(df, 0)
    assert [(f.name, f.dataType) for f in once.schema] == [(f.name, f.dataType) for f in df.schema]
    got = sorted(once.collect(), key=lambda r: r["i"])
    assert tuple(got[0]) == (0, "0", 0.0, "0", None)
    assert tuple(got[1]) == (3, "  ", 1.5, "x", day)
    assert sorted(clean.fill_missing(once, 0).collect()) == sorted(once.collect())


def _pair_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_roc_matches_all_pairs_with_ties(spark):
    rng = random.Random(7)
    data = [(float(rng.randint(0, 40)) / 4, float(rng.random() < 0.4)) for _ in range(400)]
    df = spark.createDataFrame(data, "score double, label double")
    auc = evaluate.roc_auc(df, "score", "label").first()["auc"]
    assert auc == pytest.approx(_pair_auc(*zip(*data)), abs=1e-12)
    curve = evaluate.roc_curve(df, "score", "label").orderBy("point").collect()
    assert len(curve) == len({s for s, _ in data}) + 2
    assert all(a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"] for a, b in zip(curve, curve[1:]))
    area = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(curve, curve[1:]))
    assert area == pytest.approx(auc, abs=1e-12)
    binned = evaluate.binned_roc_auc(df, "score", "label", n_bins=10).first()["auc"]
    assert abs(binned - auc) < 0.05


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.1, 1.0), (0.9, 1.0)], "score double, label double")
    assert evaluate.roc_auc(df, "score", "label").first()["auc"] is None
    report = evaluate.binary_report(df, "score", "label").first()
    assert report["auc"] is None and report["hard_label_auc"] is None and report["tp"] == 1


def test_split_ignores_partitioning_and_copies_share_a_side(spark):
    keys = spark.range(0, 3000).select(F.col("id").alias("rowid"))
    copies = keys.unionByName(keys.where("rowid % 7 = 0"))
    one = features.with_split(copies.repartition(1), "rowid").collect()
    many = features.with_split(copies.repartition(13), "rowid").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    sides = {}
    for r in one:
        sides.setdefault(r["rowid"], set()).add(r["split"])
    assert all(len(s) == 1 for s in sides.values())
    share = sum(1 for s in sides.values() if "test" in s) / len(sides)
    assert 0.07 < share < 0.13


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up values: NULL next to empty text and its own mark, spaces, tabs, commas, quotes, a newline, NaN.
    rows = [(1, None, float("nan")), (2, "", 0.5), (3, '  a, "b"\tc  ', -1e-300), (4, "two\nlines", None), (5, "\\N", 1.0), (6, "\\\\N", 2.0)]
    df = spark.createDataFrame(rows, "k bigint, s string, x double")
    files.write_csv_lossless(df, str(tmp_path / "out"))
    back = files.read_csv_lossless(spark, str(tmp_path / "out"), df.schema)
    def key(r):
        return (r["k"], r["s"], "nan" if r["x"] is not None and math.isnan(r["x"]) else r["x"])
    assert sorted(map(key, back.collect())) == sorted(map(key, df.collect()))


def test_export_lines_are_classified_one_by_one(spark):
    cols = [("id", "bigint"), ("name", "string"), ("x", "double"), ("day", "date")]
    # Made-up export file: BOM, comment, header, quoted commas and quotes, CR, bad cells, extra field.
    lines = [
        "﻿# export", "id,name,x,day", '1,"a, ""b""",1.5,2010-01-02', "2,,NaN,\r", "",
        "3,c,n/a,2010-01-02", "4,d,1.0,2010-01-02,extra", "5,e", "id,name,x,day", '6,"open,2.0,2011-02-03',
    ]
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)], "path string, line_no bigint, line string")
    kinds = {r["line_no"]: r["kind"] for r in exports.classify_lines(df, cols).collect()}
    assert kinds == {1: "skipped", 2: "skipped", 3: "row", 4: "row", 5: "skipped", 6: "malformed",
                     7: "malformed", 8: "malformed", 9: "skipped", 10: "malformed"}
    rows = {r["id"]: r for r in exports.export_rows(exports.classify_lines(df, cols), cols).collect()}
    assert rows[1]["name"] == 'a, "b"' and rows[1]["day"] == datetime.date(2010, 1, 2)
    assert rows[2]["name"] is None and math.isnan(rows[2]["x"]) and rows[2]["day"] is None


def test_approximate_counts_stay_within_their_bounds(spark):
    rng = np.random.default_rng(3)
    vocab = [f"w{i}" for i in range(3000)]
    weights = 1 / np.arange(1, 3001)
    picks = rng.choice(vocab, size=60000, p=weights / weights.sum())
    lines = [" ".join(picks[i : i + 30]) for i in range(0, len(picks), 30)]
    df = spark.createDataFrame([(l,) for l in lines], "line string").repartition(4)
    exact = {r["word"]: r["count"] for r in text.word_count(df).collect()}
    n = sum(exact.values())
    top = text.approx_top_words(df, k=20, capacity=5000).collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    for r in top:
        assert abs(r["count"] - exact[r["word"]]) <= 0.001 * n
    distinct = text.approx_distinct_words(df).first()
    assert distinct["n_words"] == n
    assert abs(distinct["n_distinct"] - len(exact)) <= 0.02 * len(exact)
    est = {r["column_name"]: r["n_distinct"] for r in profile.approx_distinct_counts(df.select(F.col("line"), F.lit(1).alias("one"), F.lit(None).cast("int").alias("none"))).collect()}
    assert est["one"] == 1 and est["none"] == 0


def test_read_csv_infers_types_and_skips_comments(spark, tmp_path):
    # Made-up file with comments before and between the rows.
    (tmp_path / "export.csv").write_text("# made on a Monday\nid,ratio,day,name\n1,0.5,2010-01-02,a\n# note\n2,,2011-02-03,b\n")
    df = files.read_csv(spark, str(tmp_path / "export.csv"))
    assert dict(df.dtypes) == {"id": "int", "ratio": "double", "day": "date", "name": "string"}
    assert [(r["id"], r["ratio"]) for r in df.orderBy("id").collect()] == [(1, 0.5), (2, None)]


def test_distinct_counts_take_null_and_nan_as_values(spark):
    rows = [(0.0, None, "a"), (-0.0, None, "A"), (float("nan"), None, "a "), (float("nan"), None, None), (None, None, "a")]
    df = spark.createDataFrame(rows, "x double, y int, s string")
    assert {r["column_name"]: r["n_distinct"] for r in profile.distinct_counts(df).collect()} == {"x": 3, "y": 1, "s": 4}
    for counts in (profile.distinct_counts, profile.approx_distinct_counts):
        assert {tuple(r) for r in counts(df.limit(0)).collect()} == {("x", 0), ("y", 0), ("s", 0)}


def test_rare_words_are_reported_too(spark):
    # More words than counters, and none of them frequent.
    df = spark.createDataFrame([(f"w{i}",) for i in range(6000)], "line string").coalesce(1)
    top = text.approx_top_words(df, k=20, capacity=500).collect()
    assert [r["rank"] for r in top] == list(range(1, 21)) and {r["count"] for r in top} == {1}


def test_one_profile_gives_all_reports(spark, small):
    raw = catalogue(spark, small)
    profiled = cleaning.profile_catalogue(raw)
    assert sorted(cleaning.constant_in_profile(profiled, raw.columns)) == ["koi_eccen", "koi_ldm_coeff4"]
    reports = cleaning.profile_reports(profiled, raw)
    direct = {
        "shape": profile.table_shape(raw), "class_counts": profile.value_counts(raw, "koi_disposition"), "schema": profile.profile_columns(raw),
        "time0_err1": profile.describe_column(learnable_rows(raw), "koi_time0_err1"),
    }
    for name, expected in direct.items():
        assert reports[name].columns == expected.columns
        assert rows_of(reports[name].collect()) == rows_of(expected.collect())
    empty = cleaning.profile_reports(cleaning.profile_catalogue(raw.limit(0)), raw)
    assert tuple(empty["shape"].first()) == (0, 49) and empty["time0_err1"].first()["n"] == 0


def test_running_counts_with_many_buckets_ties_and_groups(spark):
    rng = random.Random(11)
    data = [(rng.choice("ab"), rng.choice([0.0, rng.gauss(0, 1), float(rng.randint(0, 9))]), float(rng.random() < 0.3)) for _ in range(1500)]
    df = spark.createDataFrame(data, "g string, score double, label double")
    got = {r["g"]: r["auc"] for r in evaluate.auc_by_group(df, "score", "label", "g").collect()}
    for g in "ab":
        assert got[g] == pytest.approx(_pair_auc(*zip(*[(s, y) for h, s, y in data if h == g])), abs=1e-12)
    report = evaluate.binary_report(df, "score", "label", 0.5).first()
    assert report["auc"] == pytest.approx(_pair_auc(*zip(*[(s, y) for _, s, y in data])), abs=1e-12)
    assert report["tp"] == sum(s > 0.5 and y == 1 for _, s, y in data)
