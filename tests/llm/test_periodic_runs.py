"""Periodic runs of words against a search of all places and periods."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tabkit.llm import periodic_runs
from tabkit.llm.periodic_runs import collapse_runs, find_runs, run_report


def runs_by_hand(words):
    """All maximal stretches with a smallest period, of six words and four periods at least."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            size = end + q - at
            if size >= max(6, 4 * q):
                found.setdefault((at, size), q)
            at = end + 1
    return sorted(((s, z, q) for (s, z), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic(rng, letters, size):
    words = []
    while len(words) < size:
        part = rng.choices(letters, k=rng.randrange(1, 12))
        words += part * rng.choice([1, 1, 4, 5, 9]) + part[: rng.randrange(len(part))]
    return words


@pytest.mark.parametrize("letters", ["ab", "abc", "abcdefghij"])
def test_runs_match_brute_force(letters):
    rng = random.Random(len(letters))
    for size in [*range(1, 40), 200, 500]:
        for _ in range(6):
            words = periodic(rng, letters, size)
            assert find_runs(np.unique(words, return_inverse=True)[1]) == runs_by_hand(words)


def test_documents_are_collapsed(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "INDEXED_WORDS", 50)
    rng = random.Random(9)
    texts = [None, "", " \t\n", "one", "same " * 40, "é b c " * 9, "x " * 5, "ab\vcd\r" * 400]
    texts += [" ".join(periodic(rng, "abc", rng.randrange(1, 90))) for _ in range(60)]
    rows = [(i, t, "x", 3) for i, t in enumerate(texts)] + [(None, "z " * 7, "x", 3), (4, texts[4], "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, length int")
    collapsed, report = collapse_runs(docs).collect(), run_report(docs).collect()
    assert len(collapsed) == len(report) == len(rows)
    assert sorted(r.doc_id for r in report if r.doc_id is not None) == sorted([*range(len(texts)), 4])
    by_id = {r.doc_id: r for r in report}
    for row in collapsed:
        text = "z " * 7 if row.doc_id is None else texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_hand(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for s, z, q in runs for i in range(s + q, s + z)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)
        told = by_id[row.doc_id]
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        milli = best[1] * 1000 // best[2] if runs else None
        assert told[1:6] == (len(runs), best[0], best[1], best[2], milli)
        assert told.runs_sha256 == hashlib.sha256("".join(f"{s},{z},{q}\n" for s, z, q in runs).encode()).hexdigest()
        assert told.collapsed_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_no_documents_give_no_rows(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
