"""Deterministic keyed splitting.

A row's side depends only on its key and the seed: h is the first eight hex
digits of MD5('<seed>:<key>') read as an unsigned 32-bit integer, divided by
2^32. Unlike ``randomSplit`` the result does not change with row order,
partitioning, repeats or executor loss, and it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_unit(key: Column | str, seed: int = 11) -> Column:
    """h in [0, 1) from MD5 of '<seed>:<key>'."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_side(key: Column | str, test_fraction: float = 0.2, seed: int = 11) -> Column:
    """'test' when h >= 1 - test_fraction, else 'train'."""
    return F.when(split_unit(key, seed) >= F.lit(1.0 - test_fraction), F.lit("test")).otherwise(F.lit("train"))
