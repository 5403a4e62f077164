"""Exact set membership from a cascade of Bloom filters.

The first filter holds the listed keys. It wrongly accepts some of the other
keys in use; those go into a second filter, the listed keys that this one
wrongly accepts into a third, and so on until a filter accepts nothing wrongly.
A key of the known universe is listed exactly if the first filter that rejects
it has an even number. The filters are small literals in the query plan, so a
lookup needs neither a join nor Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.llm.storage import store

#: Keys that a list may hold, so that its filters stay below some tens of megabytes.
MAX_KEYS = 5_000_000
#: Bits of one partial bitmap of ``bitmap_construct_agg``.
BITMAP_BITS = 32_768


@dataclass(frozen=True)
class BloomFilter:
    """A bit array, and how many of its bits each key sets."""

    level: int
    bits: bytes
    hashes: int

    def accepts(self, key: Column) -> Column:
        """Whether all bits of the key are set."""
        found = F.lit(True)
        for position in _positions(key, self.level, self.hashes, len(self.bits) * 8):
            byte = F.conv(F.hex(F.substring(F.lit(self.bits), (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
            found = found & (F.call_function("getbit", byte, (position % 8).cast("int")) == 1)
        return found


def _positions(key: Column, level: int, hashes: int, size: int) -> list[Column]:
    first, step = (F.pmod(h, F.lit(size)) for h in (F.xxhash64(F.lit(level), key), F.xxhash64(key, F.lit(level))))
    return [(first + step * i) % size for i in range(hashes)]


def _build(keys: DataFrame, level: int, n_keys: int, error: float) -> BloomFilter:
    """A filter of all rows of ``key`` that wrongly accepts about the share ``error`` of other keys."""
    hashes = max(1, round(-math.log2(error)))
    buckets = max(1, math.ceil(n_keys * hashes / math.log(2) / BITMAP_BITS))
    place = F.explode(F.array(*_positions(F.col("key"), level, hashes, buckets * BITMAP_BITS)))
    parts = (
        keys.select(place.alias("place"))
        .withColumn("place", F.col("place") + 1)
        .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    )
    found = {r["bucket"]: bytes(r["bits"]) for r in parts.collect()}
    return BloomFilter(level, b"".join(found.get(i + 1, bytes(BITMAP_BITS // 8)) for i in range(buckets)), hashes)


@dataclass(frozen=True)
class Cascade:
    """Filters that tell the listed keys of a universe from all others."""

    filters: tuple[BloomFilter, ...]

    def lists(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for f in reversed(self.filters):
            answer = F.when(f.accepts(key), answer).otherwise(F.lit(f.level % 2 == 0))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade for the keys in ``listed``, exact for them and for all in ``universe``.

    Both have one column of strings; null keys are ignored and repeated ones
    count once. An empty list gives a cascade without filters that lists nothing.
    Raises ValueError for more than MAX_KEYS listed keys.
    """
    listed = store(listed.toDF("key").where("key is not null").distinct(), "listed_keys")
    others = store(universe.toDF("key").where("key is not null").distinct().join(listed, "key", "left_anti"), "other_keys")
    n_keys, n_others = listed.count(), others.count()
    if n_keys > MAX_KEYS:
        raise ValueError(f"{n_keys} listed keys are more than the {MAX_KEYS} that filters are made for")
    filters: list[BloomFilter] = []
    inside, outside = listed, others
    error = min(0.5, math.sqrt(0.5) * n_keys / max(n_others, 1))  # about as many wrongly accepted keys as listed ones
    while n_keys:
        filters.append(_build(inside, len(filters) + 1, n_keys, error))
        wrong = store(outside.where(filters[-1].accepts(F.col("key"))), "accepted_keys")
        inside, outside, error, n_keys = wrong, inside, 0.5, wrong.count()
    return Cascade(tuple(filters))
