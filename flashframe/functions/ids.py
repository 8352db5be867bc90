"""Deterministic per-file and per-row identifiers.

A sweep file gets a block id (when its wear condition has no lookup entry) and
a device uid drawn "at random" once per file.  Instead of ``rand()`` (per row,
and dependent on partitioning) they are hashes of a seed and the file's path,
so a file keeps its ids across reruns, task retries and cluster sizes.  The
hash is the first 32 bits of an MD5 digest, which any SQL engine with
``md5`` can reproduce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 20240101
BLOCKS_PER_CHIP = 48  # fallback block ids lie in 1..48
UID_PARTS = 4  # a uid is four 8-digit numbers joined by '_'
UID_LOW, UID_SPAN = 10_000_000, 90_000_000  # each part lies in 10000000..99999999


def hash32(*parts: Column) -> Column:
    """0 .. 2**32 - 1 from the MD5 of the parts joined by ':'."""
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def fallback_block_id(path: Column, seed: int = DEFAULT_SEED) -> Column:
    """A block id in ``1..48`` fixed per path."""
    return F.pmod(hash32(F.lit(seed), F.lit("block"), path), F.lit(BLOCKS_PER_CHIP)) + 1


def file_uid(path: Column, seed: int = DEFAULT_SEED) -> Column:
    """Four 8-digit numbers joined by '_', fixed per path."""
    parts = [
        (F.pmod(hash32(F.lit(seed), F.lit(f"uid{i}"), path), F.lit(UID_SPAN)) + UID_LOW).cast("string")
        for i in range(UID_PARTS)
    ]
    return F.concat_ws("_", *parts)


def seeded_int(seed: int, low: int, high: int, *key: Column) -> Column:
    """An integer in ``low..high`` that depends only on the seed and the key columns."""
    span = high - low + 1
    return F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(span)) + F.lit(low)
