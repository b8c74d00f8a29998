"""Filter a large table by a set of keys without shuffling it.

Key sets too large to broadcast are reduced to a split-block Bloom filter: each key sets one bit in
each of the eight words of one block. The blocks are the rows of a small table, so building the
filter is an aggregation and probing it is a broadcast join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from marketmill.runtime import fits_broadcast_threshold, materialize_and_count

WORDS_PER_BLOCK = 8
# The false positive rate is about 0.1% at this many keys per block, and about 33% at four times
# as many.
KEYS_PER_BLOCK = 32
MAX_KEYS_PER_BLOCK = 4 * KEYS_PER_BLOCK
# Caps the broadcast bitset at 64 MiB.
MAX_BLOCKS = 2**20


def bloom_filter_rows(
    df: DataFrame, keys: DataFrame, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Return all rows of ``df`` that match a row of ``keys``, possibly with some false positives.

    The columns of ``keys`` are the join keys and must have the same types on both sides. ``df`` is
    only shuffled if the keys would saturate a filter of ``max_blocks``, which forces an exact join.
    """
    key_cols, (keys, n_keys) = keys.columns, materialize_and_count(keys)
    if fits_broadcast_threshold(keys) or n_keys > max_blocks * MAX_KEYS_PER_BLOCK:
        return df.join(keys, key_cols, "left_semi").select(*df.columns)
    return df.join(*_build_bloom_filter(keys, n_keys, max_blocks), "left_semi")


def bloom_anti_join(
    df: DataFrame, keys: DataFrame, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Return the exact anti join of ``df`` and ``keys``, shuffling only the probable matches.

    The columns of ``keys`` are the join keys and must have the same types on both sides. ``df`` is
    read twice, so pass a materialized table.
    """
    key_cols, (keys, n_keys) = keys.columns, materialize_and_count(keys)
    if fits_broadcast_threshold(keys) or n_keys > max_blocks * MAX_KEYS_PER_BLOCK:
        return df.join(keys, key_cols, "left_anti").select(*df.columns)
    blocks, might_contain = _build_bloom_filter(keys, n_keys, max_blocks)
    false_positives = df.join(blocks, might_contain, "left_semi").join(
        keys, key_cols, "left_anti"
    )
    return df.join(blocks, might_contain, "left_anti").unionByName(false_positives)


def _build_bloom_filter(
    keys: DataFrame, n_keys: int, max_blocks: int
) -> tuple[DataFrame, list[Column]]:
    """Return the broadcast filter blocks and the join conditions that test a row for membership."""
    key_cols = keys.columns
    n_blocks = min(math.ceil(n_keys / KEYS_PER_BLOCK), max_blocks) or 1
    block_id = pmod(xxhash64(*key_cols), lit(n_blocks))
    masks = _build_bit_masks(key_cols)
    words = (bit_or(mask).alias(word) for word, mask in masks.items())
    blocks = keys.groupBy(block_id.alias("_block")).agg(*words)
    bit_checks = (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    return broadcast(blocks), [block_id == col("_block"), *bit_checks]


def _build_bit_masks(key_cols: Sequence[str]) -> dict[str, Column]:
    """Return a key's single-bit mask for each word, derived from six bits of a second hash."""
    bit_hash = xxhash64(lit("bits"), *key_cols)
    shifts = (
        shiftright(bit_hash, 6 * word).bitwiseAND(63) for word in range(WORDS_PER_BLOCK)
    )
    one = lit(1).cast("bigint")
    return {
        f"_word_{word}": call_function("shiftleft", one, shift.cast("int"))
        for word, shift in enumerate(shifts)
    }
