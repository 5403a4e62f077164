"""The whole pipeline on small made-up documents with repeated, missing and misleading ids."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = random.Random(5).sample([a + b + c for a in "bdfgkl" for b in "aeiou" for c in "mnprst"], 150)


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def tables(spark, tmp_path):
    def write(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxicity string")
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        # Made-up labels: documents from 1000 on are insults.
        labels = docs.where("doc_id >= 100").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") >= 1000).cast("int").alias("toxic"))
        labels.write.parquet(f"{tmp_path}/labels.parquet")
        spark.createDataFrame([(1, prose("item", 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_stages_remove_rows_and_not_ids(spark, tables):
    one, two, three = prose(1), prose(2), prose(3)
    rows = [(5, one), (6, one), (6, two), (6, two), (None, three), (None, three), (None, prose(4)), (7, None), (8, "")]
    rows += [(9, f"{prose(9)} {prose('item', 12)} {prose(10)}")]
    rows += [(100 + i, prose(100 + i)) for i in range(40)] + [(1000 + i, f"{prose(1000 + i)} zargolig {prose(i + 2000)}") for i in range(20)]
    folder = tables([(i, t, "en", "web", len(t or ""), "kept") for i, t in rows])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.store(stage(spark, docs, folder), name)
        assert docs.columns == before.columns
    kept = docs.collect()
    expected = [one, two, three, prose(4), f"{prose(9)}  {prose(10)}", *(prose(100 + i) for i in range(40))]
    assert sorted(r.text for r in kept if r.text) == sorted(expected)
    assert sum(not r.text for r in kept) == 1 and {r.toxicity for r in kept} == {"kept"}
    assert {r.doc_id for r in kept if r.text == one} == {5}


def test_pipeline_packs_what_is_left_and_takes_no_rows(spark, tables):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    assert corpus_pipeline.run(spark, tables([])).count() == 0
