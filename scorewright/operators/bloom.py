"""A Bloom filter in plain Spark SQL, for key sets that are too large to broadcast.

The filter is a table of blocks of eight 64-bit words. A key sets one bit in each word of one block (Putze, Sanders and
Singler, 2007), so building it takes a single aggregation and probing it a single broadcast join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from scorewright.runtime import stash

# Caps the broadcast filter at 64 MB of bits.
MAX_BLOCKS = 1 << 20

_WORDS_PER_BLOCK = 8
# The false positive rate is about 0.5% at the target number of keys per block and about 50% at the maximum.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 44, 160
_BLOCK_COL = "_block"


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` blocks over the key columns ``on``. Only non-empty blocks are stored."""

    on: tuple[str, ...]
    size: int
    blocks: DataFrame

    @classmethod
    def of(
        cls, keys_df: DataFrame, most_blocks: int = MAX_BLOCKS
    ) -> BloomFilter | None:
        """Build a filter from materialised, distinct keys. Return None if the false positive rate would be too high."""
        num_keys = keys_df.count()
        on = tuple(keys_df.columns)
        if num_keys > most_blocks * _MOST_KEYS_PER_BLOCK:
            return None
        num_blocks = min(max(math.ceil(num_keys / _KEYS_PER_BLOCK), 1), most_blocks)
        word_aggs = (
            bit_or(mask).alias(word_col) for word_col, mask in _bit_masks(on).items()
        )
        return cls(
            on,
            num_blocks,
            stash(
                keys_df.groupBy(_block(on, num_blocks).alias(_BLOCK_COL)).agg(
                    *word_aggs
                )
            ),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle.

        The key columns must have the same types as when the filter was built.
        """
        joined_df = df.join(
            broadcast(self.blocks),
            _block(self.on, self.size) == col(_BLOCK_COL),
            "left",
        )
        bit_checks = (
            zeroifnull(word_col).bitwiseAND(mask) != 0
            for word_col, mask in _bit_masks(self.on).items()
        )
        might_contain = reduce(and_, bit_checks)
        return joined_df.where(might_contain).drop(
            *self.blocks.columns
        ), joined_df.where(~might_contain).drop(*self.blocks.columns)


def _block(on: tuple[str, ...], num_blocks: int) -> Column:
    return pmod(F.hash(*on), lit(num_blocks))


def _bit_masks(on: tuple[str, ...]) -> dict[str, Column]:
    """Return the key's single-bit mask for each word column, each derived from six bits of a second hash."""
    bit_offsets = (
        shiftright(xxhash64(*on), 6 * word_index).bitwiseAND(63).cast("int")
        for word_index in range(_WORDS_PER_BLOCK)
    )
    one = lit(1).cast("bigint")
    return {
        f"_word_{word_index}": call_function("shiftleft", one, offset)
        for word_index, offset in enumerate(bit_offsets)
    }
