"""Deterministic hash buckets from MD5, identical on every run, partitioning and engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_mod(c: Column, n: int) -> Column:
    """(MD5 of c's UTF-8 bytes as an unsigned 128-bit big-endian integer) mod n.

    The 32 hex digits are folded as four 32-bit limbs, acc = (acc * 2^32 + limb) mod n,
    which stays exact in 64-bit arithmetic for any n below 2^31.
    """
    h = F.md5(c)
    acc = F.lit(0).cast("long")
    for i in range(4):
        limb = F.conv(F.substring(h, 8 * i + 1, 8), 16, 10).cast("long")
        acc = (acc * F.lit(1 << 32) + limb) % F.lit(n)
    return acc.cast("int")
