"""A blocked Bloom filter, built and probed in Spark SQL.

Each key sets one bit in every 64-bit word of a single cache-line-sized block (Putze et al.,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Blocks are stored as rows, so building the
filter takes one aggregation, mostly done map-side before the shuffle, and a probe takes one lookup.
"""

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from fleetfit.runtime import StrategyThreshold, materialize

MAX_FILTER_BYTES = StrategyThreshold("spark.fleetfit.filterBytes", 64 << 20)
BLOCK_WORDS = 8
BLOCK_BYTES = 8 * BLOCK_WORDS

_BLOCK_COLUMN = "_block"
_WORD_COLUMNS = [f"_word{index}" for index in range(BLOCK_WORDS)]


class BlockedBloomFilter(NamedTuple):
    """A Bloom filter of ``n_blocks`` blocks. Only blocks with at least one bit set are stored."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, bits_per_key: float = 16
    ) -> "BlockedBloomFilter":
        """Build a filter from the non-null values of ``key``.

        At 16 bits per key, the false positive rate is about 0.1%. The size is capped at
        ``spark.fleetfit.filterBytes``, so the filter is always safe to broadcast. Exceeding its
        capacity only raises the false positive rate.
        """
        if bits_per_key <= 0:
            raise ValueError("bits_per_key must be positive")
        keys = df.select(key).dropna()
        required_blocks = math.ceil(keys.count() * bits_per_key / (8 * BLOCK_BYTES))
        n_blocks = max(
            1, min(required_blocks, MAX_FILTER_BYTES.of(df.sparkSession) // BLOCK_BYTES)
        )
        word_aggs = (
            bit_or(mask).alias(word)
            for word, mask in zip(_WORD_COLUMNS, _build_bit_masks(key))
        )
        return cls(
            materialize(
                keys.groupBy(_block(key, n_blocks).alias(_BLOCK_COLUMN)).agg(*word_aggs)
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only if ``key`` is definitely absent."""
        join_condition = _block(key, self.n_blocks) == col(_BLOCK_COLUMN)
        bit_checks = (
            col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, _build_bit_masks(key))
        )
        might_contain = reduce(
            and_, bit_checks, col(key).isNotNull() & col(_BLOCK_COLUMN).isNotNull()
        )
        joined = df.join(broadcast(self.blocks), join_condition, "left")
        return joined.withColumn(output_col, might_contain).drop(
            _BLOCK_COLUMN, *_WORD_COLUMNS
        )


def _block(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _build_bit_masks(key: str) -> list[Column]:
    """Return a single-bit mask per word, each selected by six bits of a second hash."""
    bit_positions = (
        f"shiftright(xxhash64(1, {key}), {6 * index}) & 63"
        for index in range(BLOCK_WORDS)
    )
    return [expr(f"shiftleft(1L, int({position}))") for position in bit_positions]
