"""Exact, near and line duplicates against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tabkit.llm.components import connected_components
from tabkit.llm.exact_dedup import exact_duplicates, frequent_digests
from tabkit.llm.simhash import near_duplicates, spanning_links
from tabkit.llm.storage import store

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew".split()
DOCS = "doc_id long, text string, n long, digest string, component_id long, line string"


def documents(spark, texts):
    """Texts numbered from 0, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 7, "y") for i, t in enumerate(texts)], DOCS)


def components(n, linked):
    """The smallest member reachable from each of ``n`` items."""
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_exact_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "\t\n ", "a b", "a  b", "a b", " a b", "A b"] + ["same text"] * 60
    texts += [rng.choice([" ", "  ", "\n"]).join(rng.choices(WORDS[:3], k=2)) for _ in range(80)]
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for counters in (2, 1000):
        got = {r.doc_id: r for r in exact_duplicates(documents(spark, texts), counters).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(plain):
            row = (plain.index(text), plain.count(text), plain.index(text) == i, hashlib.sha256(text.encode()).hexdigest())
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == row


def test_exact_duplicates_with_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert got == {(1, 1, 3, True): 2, (None, 1, 3, False): 1, (None, None, 1, True): 1}
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_every_frequent_digest_is_found(spark):
    rows = ["big"] * 300 + [f"d{i}" for i in range(500)] + ["mid"] * 120
    random.Random(1).shuffle(rows)
    found = frequent_digests(spark.createDataFrame([(r,) for r in rows], "digest string").repartition(7), 10)
    assert {"big", "mid"} <= {r.digest for r in found.collect()}


def simhash(text, words=4):
    """A fingerprint computed bit by bit."""
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[i : i + words]) for i in range(max(len(found) - words, 0) + 1)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "É two three", "word " * 30_000]
    for _ in range(12):
        base = rng.choices(WORDS, k=150)
        for _ in range(5):
            copy = list(base)
            copy[rng.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    prints = [simhash(t) for t in texts]
    near = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    least = components(len(texts), near)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, least))}
    assert len(set(least)) < len(texts) - 10
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [0, 2, 4])
def test_spanning_links_connect_all_close_values(max_bits):
    rng = np.random.default_rng(2)
    value = rng.integers(0, 1 << 12, 300).astype(np.uint64)
    group = np.sort(rng.integers(0, 3, 300))
    a, b = spanning_links(group, value, max_bits)
    near = [(i, j) for i in range(300) for j in range(i) if group[i] == group[j] and int(value[i] ^ value[j]).bit_count() <= max_bits]
    assert components(300, list(zip(a.tolist(), b.tolist()))) == components(300, near)
    assert len(a) == 300 - len(set(components(300, near)))


def test_components_of_a_chain_a_star_and_a_ring(spark):
    chain = [(i, i + 1) for i in range(100, 164)]
    star = [(500, 500 + i) for i in range(1, 40)]
    ring = [(900, 901), (901, 902), (902, 900), (900, 900), (None, 900)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star + ring, "a long, b long")).collect()}
    expected = {n: 100 for n in range(100, 165)} | {n: 500 for n in range(500, 540)} | {n: 900 for n in range(900, 903)}
    assert got == expected


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
