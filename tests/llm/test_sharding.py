"""Shards of documents against the smallest capacity found by trying all cuts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabkit.llm import sharding
from tabkit.llm.sharding import shard_documents, shard_starts


def smallest_capacity(sizes, shards):
    """Least possible size of the largest of ``shards`` stretches, by dynamic programming."""
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [min(max(best[i], sum(sizes[i:j])) for i in range(j + 1)) for j in range(len(sizes) + 1)]
    return best[-1]


@pytest.mark.parametrize("first_bits", [2, 12])
def test_capacity_is_the_smallest(spark, monkeypatch, first_bits):
    monkeypatch.setattr(sharding, "FIRST_BITS", first_bits)
    monkeypatch.setattr(sharding, "ROUND_BITS", 6)
    rng = random.Random(first_bits)
    for sizes in ([rng.randrange(8, 90) for _ in range(40)], [8] * 30 + [700] + [9] * 9, [50]):
        keys = sorted(rng.getrandbits(64) - 2**63 for _ in sizes)
        groups = spark.createDataFrame(list(zip(keys, sizes)), "text_key long, size long").coalesce(1).cache()
        for shards in (1, 7):
            capacity, starts = shard_starts(groups, shards)
            assert capacity == smallest_capacity(sizes, shards)
            shard_of = [sum(k >= s for s in starts) for k in keys]
            assert max(sum(z for z, s in zip(sizes, shard_of) if s == n) for n in range(shards)) <= capacity


def test_documents_keep_equal_texts_together_and_fill_all_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_BYTES", 300)
    rng = random.Random(4)
    texts = [None, "", "é", "long " * 900] + ["copy"] * 120 + ["".join(rng.choices("ab ", k=rng.randrange(60))) for _ in range(200)]
    rows = [(i, t, 1, "x", 7) for i, t in enumerate(texts)] + [(None, "no id", 1, "x", 7), (3, "long " * 900, 1, "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, piece string, size int")
    got = shard_documents(docs, 6).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((r[0] or -1, r[1] or "") for r in rows)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in got:
        assert r.size == len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
        homes[r.text or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(6))
    assert all(len(h) == 1 for h in homes.values())


def test_no_documents_give_no_rows(spark):
    assert shard_documents(spark.range(0).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))).count() == 0
