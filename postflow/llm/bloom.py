"""Blocked Bloom filters: Spark sets the bits, tasks test many keys at once with numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words in a block; a key sets one bit in each.
WORDS = 8


def block_of(key: Column, blocks: int) -> Column:
    """The block that a key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bits_of(key: Column) -> Column:
    """A number whose groups of six bits choose the key's bit in each word."""
    return F.xxhash64(key, F.lit(1))


def bloom_filter(keys: DataFrame, key: str, most_blocks: int = 1 << 16) -> np.ndarray:
    """A blocked Bloom filter of ``keys[key]``: rows are blocks of ``WORDS`` 64-bit words.

    It has about 16 bits a key, but never more than ``most_blocks`` blocks of 64 bytes; a longer
    list makes more false positives, not a larger filter. Spark combines the keys' bits by
    block, and only the finished blocks come to the driver.
    """
    blocks = max(1, min(most_blocks, keys.count() // 32))
    words = [F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(bits, {6 * k}) & 63 AS int)))").alias(f"w{k}") for k in range(WORDS)]
    rows = keys.select(block_of(F.col(key), blocks).alias("block"), bits_of(F.col(key)).alias("bits")).groupBy("block").agg(*words)
    table = np.zeros((blocks, WORDS), np.int64)
    found = rows.toPandas().to_numpy(np.int64)
    table[found[:, 0]] = found[:, 1:]
    return table.view(np.uint64)


def may_hold(table: np.ndarray, block: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which keys the filter may hold, by their block and bits."""
    held = np.ones(len(block), bool)
    for k in range(WORDS):
        place = (bits.view(np.uint64) >> np.uint64(6 * k)) & np.uint64(63)
        held &= (table[block, k] >> place) & np.uint64(1) == 1
    return held
