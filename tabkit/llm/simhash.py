"""Near-duplicate documents by SimHash.

Every document gets a 64-bit fingerprint of its word shingles. Two documents
are linked when their fingerprints differ in few bits. Cut into blocks, two
such fingerprints must agree on all but that many blocks, so only fingerprints
that share a choice of blocks are compared, bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.components import connected_components
from tabkit.llm.storage import store
from tabkit.session import table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints compared in one go; larger groups are cut into tiles that meet pair by pair.
TILE = 1024
#: Shingles whose bits are counted at a time.
SLICE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text; 0 if it has no word.

    A-Z count as a-z, words are runs without ASCII white space, and a text
    with fewer words than a shingle is one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(words, len(found)) - 1
    starts, ends = starts[: len(found) - span].tolist(), ends[span:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SLICE):
        pairs = zip(starts[at : at + SLICE], ends[at : at + SLICE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def block_masks(rows: int, max_bits: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_bits`` agree on at least one.

    More blocks give longer masks, so that a mask value has few fingerprints
    of ``rows`` evenly spread ones.
    """
    blocks = max_bits + 2
    while 64 * (blocks - max_bits) // blocks < np.log2(max(rows, 2)) - 3 and blocks < 2 * max_bits + 1:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) - (sum(chosen) >> 63 << 64) for chosen in combinations(parts, blocks - max_bits)]


def spanning_links(group: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each run of equal ``group``, all values within ``max_bits`` of each other.

    Every pair is compared, but a pair that earlier links already connect adds none.
    """
    parent = np.arange(len(value))

    def root(i: np.ndarray) -> np.ndarray:
        at = parent[i]
        while not np.array_equal(up := parent[at], at):
            at = up
        return at

    left, right = [], []
    near, gap = np.arange(len(value)), 0
    while len(near):
        gap += 1
        near = near[near + gap < len(value)]
        near = near[group[near] == group[near + gap]]
        close = near[np.bitwise_count(value[near] ^ value[near + gap]) <= max_bits]
        while len(close):
            a, b = root(close), root(close + gap)
            close, a, b = close[a != b], a[a != b], b[a != b]
            high, low = np.maximum(a, b), np.minimum(a, b)
            high, first = np.unique(high, return_index=True)  # one link per tree and turn; the rest is tried again
            parent[high] = low[first]
            left.append(close[first])
            right.append(close[first] + gap)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _fingerprint_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links between the distinct fingerprints in ``values`` that connect all within ``max_bits``."""
    masks = block_masks(values.count(), max_bits)
    keys = values.select(
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("mask", "bits"), "fingerprint"
    )
    shared = keys.groupBy("mask", "bits").agg(F.ceil(F.count("*") / TILE).alias("tiles"), F.count("*").alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    met = keys.join(shared, ["mask", "bits"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    group = F.xxhash64("mask", "bits", F.least("own", "other"), F.greatest("own", "other"))
    met = met.select(group.alias("group"), "fingerprint").repartition("group").sortWithinPartitions("group", "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([kept, np.stack([batch.column(i).to_numpy() for i in (0, 1)])], axis=1)
            if not rows.size:
                continue
            cut = np.searchsorted(rows[0], rows[0, -1])  # the last group may go on in the next batch
            yield links(rows[:, :cut])
            kept = rows[:, cut:]
        yield links(kept)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        a, b = spanning_links(rows[0], rows[1].view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(rows[1][a]), pa.array(rows[1][b])], ["a", "b"])

    return met.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near copies that each document belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Returns
    one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the document itself included. Texts without a
    word, null ones too, have fingerprint zero. No rows give no rows.
    """

    @F.pandas_udf("long")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, words) for t in batch], dtype="int64")

    prints = store(docs.select("doc_id", hashed("text").alias("fingerprint")), "fingerprints")
    # Nodes sort by their smallest doc_id, so the search for components finds that of each component too.
    node = F.struct(F.min("doc_id").isNull().alias("no_id"), F.min("doc_id").alias("first_id"), "fingerprint")
    values = store(prints.groupBy("fingerprint").agg(node.alias("node")), "distinct_fingerprints")
    links = _fingerprint_links(values.select("fingerprint"), max_bits)
    for end in ("a", "b"):
        links = links.join(values.select(F.col("fingerprint").alias(end), F.col("node").alias(f"{end}_node")), end)
    linked = connected_components(links.select("a_node", "b_node"))
    linked = linked.select("node.fingerprint", F.col("component.first_id").alias("component_id"))
    alone = values.join(linked, "fingerprint", "left_anti").select("fingerprint", F.col("node.first_id").alias("component_id"))
    classes = linked.union(alone)
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near copies."""
    return near_duplicates(table(spark, table_dir, "documents"))
