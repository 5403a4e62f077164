"""Deal documents into shards of nearly equal size that never part equal texts.

Equal texts form a group. The groups stand in the order of a hash of their text
and every shard takes a stretch of them, so that the largest shard is as small as
the groups allow. That capacity is found by binary search, each trial filling
shards greedily.

The driver never sees all groups. It searches over cells, each a range of hashes
with the sum of its sizes, which bound from both sides where a shard can end. Only
the cells between these bounds are then divided further, until each cut is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.storage import store
from tabkit.session import table

SHARDS = 24
#: Bytes that a document takes in a shard beside its text.
HEADER_BYTES = 8
#: Each hash range is first one of 2 ** 12 cells; later rounds add at most about 2 ** 16.
FIRST_BITS, ROUND_BITS = 12, 16
#: Bytes of a shard whose slots one task numbers.
PIECE_BYTES = 32_000_000


@dataclass
class Cells:
    """Ranges of text keys in order: lowest key, number of groups, their total and their largest size."""

    low: np.ndarray
    groups: np.ndarray
    size: np.ndarray
    largest: np.ndarray

    def reach(self, capacity: int, shards: int, backward: bool = False) -> tuple[list[int], list[int]]:
        """The least and the greatest size that the first 0, 1, ... greedily filled shards can hold together."""
        size, groups, largest = (v[::-1] if backward else v for v in (self.size, self.groups, self.largest))
        ends = np.cumsum(size)

        def fill(start: int, most: bool) -> int:
            at = int(np.searchsorted(ends, start + capacity, "right"))
            if at == len(ends):
                return int(ends[-1])
            before = int(ends[at - 1]) if at else 0
            if groups[at] == 1:
                return before
            return start + capacity if most else max(before, start + capacity - int(largest[at]) + 1)

        least, most = [0], [0]
        for _ in range(shards):
            least.append(fill(least[-1], False))
            most.append(fill(most[-1], True))
        return least, most

    def capacity_bounds(self, shards: int) -> tuple[int, int]:
        """Capacities between which the smallest feasible one lies, both included."""
        total = int(self.size.sum())

        def smallest(bound: int) -> int:
            low, high = max(int(self.largest.max()), -(-total // shards)), total
            while low < high:
                middle = (low + high) // 2
                if self.reach(middle, shards)[bound][-1] >= total:
                    high = middle
                else:
                    low = middle + 1
            return low

        return smallest(1), smallest(0)

    def undecided(self, low: int, high: int, shards: int) -> np.ndarray:
        """Stretches of cells with several groups that a shard may end in, filled from either side at capacities from ``low`` to ``high``."""
        total = int(self.size.sum())
        ends = np.cumsum(self.size)
        found = np.zeros(len(ends), bool)
        for backward in (False, True):
            for start, end in zip(self.reach(low, shards, backward)[0], self.reach(high, shards, backward)[1]):
                start, end = (total - end, total - start) if backward else (start, end)
                if start != end or start not in (0, total) and start != ends[np.searchsorted(ends, start)]:
                    found[np.searchsorted(ends, start, "left") : np.searchsorted(ends, end, "right") + 1] = True
        for first, end in _stretches(found):
            found[first:end] = (self.groups[first:end] > 1).any()
        return found


def _stretches(chosen: np.ndarray) -> list[list[int]]:
    """First place and end of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], chosen, [False]]).astype(int))).reshape(-1, 2).tolist()


def _cells(groups: DataFrame, bits: int) -> Cells:
    """Cells of keys that share their first ``bits`` bits."""
    found = groups.groupBy(F.shiftright("text_key", 64 - bits).alias("cell")).agg(
        F.min("text_key"), F.count("*"), F.sum("size"), F.max("size")
    )
    rows = np.array(sorted(tuple(r[1:]) for r in found.collect()), np.int64).reshape(-1, 4)
    return Cells(*rows.T)


def _divide(groups: DataFrame, cells: Cells, chosen: np.ndarray, bits: int) -> Cells:
    """Replace the ``chosen`` cells by finer ones."""
    inside = F.lit(False)
    for first, end in _stretches(chosen):
        within = F.col("text_key") >= int(cells.low[first])
        inside = inside | (within & (F.col("text_key") < int(cells.low[end])) if end < len(cells.low) else within)
    finer = _cells(groups.where(inside), bits)
    parts = [np.concatenate([getattr(cells, f)[~chosen], getattr(finer, f)]) for f in ("low", "groups", "size", "largest")]
    order = np.argsort(parts[0])
    return Cells(*(p[order] for p in parts))


def shard_starts(groups: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The smallest capacity of ``shards`` shards and the lowest text key of each but the first.

    ``groups`` has one row per group: a long ``text_key`` and its ``size`` above 0.
    Among the cuts that keep to the capacity, each is taken where it splits the
    rest most evenly, so that no shard stays empty without need.
    """
    bits = FIRST_BITS
    cells = _cells(groups, bits)
    if not len(cells.low):
        return 0, []
    low, high = cells.capacity_bounds(shards)
    while (chosen := cells.undecided(low, high, shards)).any():
        bits = min(64, bits + max(1, ROUND_BITS - int(chosen.sum()).bit_length()))
        cells = _divide(groups, cells, chosen, bits)
        low, high = cells.capacity_bounds(shards)
    total, ends = int(cells.size.sum()), np.concatenate([[0], np.cumsum(cells.size)])
    # What the last shards cannot hold must be in the ones before.
    needed = [total - held for held in cells.reach(high, shards, backward=True)[0]]
    at, starts = 0, []
    for left in range(shards, 1, -1):
        # At least one cell for this shard and, if there are as many, for each of the rest.
        first = max(np.searchsorted(ends, needed[left - 1]), min(at + 1, len(cells.low)))
        last = max(first, min(np.searchsorted(ends, ends[at] + high, "right") - 1, len(cells.low) - left + 1))
        even = ends[at] + (total - ends[at]) / left
        at = int(first + np.argmin(np.abs(ends[first : last + 1] - even)))
        starts.append(int(cells.low[at]) if at < len(cells.low) else None)
    return high, [s for s in starts if s is not None]


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. A document's
    size is that of its text in UTF-8 and HEADER_BYTES; a null text counts as an empty
    one. Returns ``doc_id``, ``text``, ``size``, ``shard`` from 0 and ``slot``, the
    document's place in its shard, from 0 without a gap. Repeated rows each have a slot;
    no documents give no rows. A group larger than an even share has its shard
    nearly to itself, and its rows are numbered by many tasks.
    """
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + HEADER_BYTES
    measured = docs.select("doc_id", "text", key.alias("text_key"), size.alias("size"))
    sizes = store(measured.drop("text"), "document_sizes")
    groups = store(sizes.groupBy("text_key").agg(F.sum("size").alias("size")), "text_groups")
    capacity, starts = shard_starts(groups, shards)
    pieces = capacity // PIECE_BYTES + 1

    def placed(rows: DataFrame) -> DataFrame:
        shard: Column = sum(((F.col("text_key") >= s).cast("int") for s in starts), F.lit(0))
        return rows.withColumn("shard", shard).withColumn("piece", F.pmod(F.xxhash64("doc_id", "size"), F.lit(pieces)))

    # Numbered within pieces, each of which starts where the pieces before it in its shard end.
    counts = placed(sizes).groupBy("shard", "piece").agg(F.count("*").alias("rows"))
    before = F.expr("coalesce(sum(rows) OVER (PARTITION BY shard ORDER BY piece ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    number = F.expr("row_number() OVER (PARTITION BY shard, piece ORDER BY doc_id, text_key)")
    numbered = placed(measured).withColumn("number", number)
    joined = numbered.join(counts.select("shard", "piece", before.alias("before")), ["shard", "piece"])
    return joined.select("doc_id", "text", "size", "shard", (F.col("before") + F.col("number") - 1).alias("slot"))


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shard all documents by size and describe each text by its checksum."""
    sharded = shard_documents(table(spark, table_dir, "documents"))
    return sharded.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
