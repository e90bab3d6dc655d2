"""Deterministic, hash-based alternatives to random numbers.

``rand`` depends on row partitioning, so a retried task or a later retraction would see a different value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName


def stable_salt(key: ColumnOrName, num_buckets: int) -> Column:
    """Return a salt that any system can recompute: the first 32 bits of the key's MD5, modulo ``num_buckets``."""
    return (
        F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % num_buckets
    ).cast("int")


def draw_uniform_int(
    key: ColumnOrName, low: int, high: int, *, seed: int, stream: str
) -> Column:
    """Hash the key to a uniform integer in ``[low, high]``. Different ``stream`` names give independent draws."""
    return F.pmod(F.xxhash64(F.lit(f"{seed}/{stream}"), key), high - low + 1) + low
