"""A blocked Bloom filter over 64-bit hashes (Putze, Sanders and Singler, WEA 2007).

A key sets one bit in each of the eight words of one block, so a probe touches a single cache line.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, pmod, shiftright

WORDS_PER_BLOCK = 8
BLOCK_BYTES = 8 * WORDS_PER_BLOCK
# 16 bits per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
MAX_BYTES = 64 << 20


def build_bloom_filter(hashes_df: DataFrame, max_bytes: int = MAX_BYTES) -> np.ndarray:
    """Build a Bloom filter over the ``hash`` column with an aggregation and return its blocks.

    The filter size is capped at ``max_bytes``. Keys beyond that capacity only increase the false positive rate.
    """
    target_blocks = min(
        hashes_df.count() // KEYS_PER_BLOCK + 2, max(1, max_bytes // BLOCK_BYTES)
    )
    # An odd block count makes the block index depend on all hash bits, so it is independent of the bit positions.
    num_blocks = (target_blocks - 1) | 1
    bit_positions = (
        shiftright("hash", 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    )
    word_aggs = (
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit))
        for bit in bit_positions
    )
    block_indexes, *word_columns = (
        hashes_df.groupBy(pmod("hash", lit(num_blocks)))
        .agg(*word_aggs)
        .toArrow()
        .columns
    )
    blocks = np.zeros((num_blocks, WORDS_PER_BLOCK), np.int64)
    blocks[block_indexes.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in word_columns]
    )
    return blocks


def might_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask that is false for hashes that are definitely not in the filter."""
    bit_positions = (hashes[:, None] >> 6 * np.arange(WORDS_PER_BLOCK)) & 63
    return ((blocks[hashes % len(blocks)] >> bit_positions) & 1).all(axis=1)
