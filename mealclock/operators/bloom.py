"""A Bloom filter over a table's join keys, for key sets too large to broadcast.

This is a split-block filter (Putze, Sanders and Singler, WEA 2007): a key's hash selects a block
of eight words and sets one bit in each. Each block is a DataFrame row, so the filter is built with
an aggregation and probed with a broadcast join, both in generated code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealclock.runtime import filter_bytes, materialize, unique_column_name

_N_WORDS = 8
# Covers a block's words, its index and its entry in the broadcast hash table.
BLOCK_BYTES = 96
# These loads give false positive rates of about 1 in 1,000 and 1 in 3, respectively.
_USUAL_KEYS_PER_BLOCK = 32
_MAX_KEYS_PER_BLOCK = 128


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the ``keys`` columns, materialised as at most ``n_blocks`` rows."""

    blocks: DataFrame
    n_blocks: int
    keys: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], n_rows: int) -> BloomFilter | None:
        """Build a filter within the session's size limit, or return ``None`` if too unselective."""
        max_blocks = filter_bytes(df.sparkSession) // BLOCK_BYTES
        n_blocks = min(max_blocks, max(1, math.ceil(n_rows / _USUAL_KEYS_PER_BLOCK)))
        if not n_blocks or n_rows > n_blocks * _MAX_KEYS_PER_BLOCK:
            return None
        blocks = (
            df.select(F.xxhash64(*keys).alias("hash"))
            .groupBy(F.pmod("hash", F.lit(n_blocks)).alias("block"))
            .agg(
                *(
                    F.bit_or(_key_bit("hash", n)).alias(f"word_{n}")
                    for n in range(_N_WORDS)
                )
            )
        )
        return cls(materialize(blocks), n_blocks, keys)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches.

        Requires no shuffle. Key types must match the source table's, as hashes depend on type.
        """
        hash_col = unique_column_name(df, "_bloom_hash")
        block_col, *word_cols = (
            unique_column_name(df, f"_bloom_{name}") for name in self.blocks.columns
        )
        probed = df.withColumn(hash_col, F.xxhash64(*self.keys)).join(
            F.broadcast(self.blocks.toDF(block_col, *word_cols)),
            F.pmod(hash_col, F.lit(self.n_blocks)) == F.col(block_col),
            "left",
        )
        bit_checks = (
            _key_bit(hash_col, n).bitwiseAND(F.col(word)) != 0
            for n, word in enumerate(word_cols)
        )
        might_match = reduce(and_, bit_checks).eqNullSafe(True)
        temp_cols = (hash_col, block_col, *word_cols)
        return probed.where(might_match).drop(*temp_cols), probed.where(
            ~might_match
        ).drop(*temp_cols)


def _key_bit(hash_col: str, word_index: int) -> Column:
    """Return a key's bit mask for one word, rehashing so it is independent of the block index."""
    bit_position = (
        f"int(shiftrightunsigned(xxhash64({hash_col}), {6 * word_index}) & 63)"
    )
    return F.expr(f"shiftleft(1L, {bit_position})")
