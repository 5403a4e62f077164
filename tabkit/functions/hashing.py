"""Reproducible row assignment by hashing a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: Column, salt: str, seed: int, modulo: int) -> Column:
    """Bucket of a key: the first 8 hex digits of md5('<salt>:<seed>:<key>') mod ``modulo``.

    The bucket depends only on the key's decimal text, never on partitioning or
    row order, so a split or fold made with it is the same on every run and on
    any cluster size. Different salts give independent assignments.
    """
    text = F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") % F.lit(modulo)
