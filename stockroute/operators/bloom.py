"""A size-bounded Bloom filter that drops most non-matching rows before a join shuffles them.

The filter is a regular DataFrame, built with an aggregation and probed with a broadcast join, so both steps run in
generated code. Each key hashes to one block of eight 64-bit words and sets one bit per word. See Putze, Sanders and
Singler, "Cache-, hash- and space-efficient Bloom filters" (2007).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import DataType

from stockroute.storage import materialize

BLOCK_COL = "bloom_block"
WORD_COLS = [f"bloom_word_{i}" for i in range(8)]

# Gives a false positive rate of about 1 in 300.
KEYS_PER_BLOCK = 40

# Cap the broadcast bits at 64 MiB. Further keys raise the false positive rate, to about 50% at MAX_USEFUL_KEYS.
MAX_BLOCKS = 2**20
MAX_USEFUL_KEYS = 160 * MAX_BLOCKS


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives. Null keys never match."""

    blocks: DataFrame
    block_count: int
    key_type: DataType

    @classmethod
    def of(cls, rows: DataFrame, key: str, expected: int) -> BloomFilter:
        """Build and materialize a filter on ``key``. The ``expected`` count only affects the false positive rate."""
        block_count = min(expected // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        block_index, bit_masks = _places(col(key), block_count)
        words = [
            bit_or(mask).alias(word_col) for word_col, mask in zip(WORD_COLS, bit_masks)
        ]
        blocks = (
            rows.where(isnotnull(key)).groupBy(block_index.alias(BLOCK_COL)).agg(*words)
        )
        return cls(materialize(blocks), block_count, rows.schema[key].dataType)

    def possible(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the set, including false positives."""
        return self._probe(rows, key, "left_semi")

    def ruled_out(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is definitely not in the set."""
        return self._probe(rows, key, "left_anti")

    def _probe(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        # Cast to the filter's key type, since equal numbers of different widths hash differently.
        probe_key = col(key).try_cast(self.key_type)
        block_index, bit_masks = _places(probe_key, self.block_count)
        bit_checks = [
            col(word_col).bitwiseAND(mask) != 0
            for word_col, mask in zip(WORD_COLS, bit_masks)
        ]
        return rows.join(
            broadcast(self.blocks),
            [probe_key.isNotNull(), block_index == col(BLOCK_COL), *bit_checks],
            how,
        )


def _places(key: Column, block_count: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and one bit mask per word. Each bit position uses six bits of a second hash."""
    second_hash = xxhash64(key, lit(1))
    shifts = [
        shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(WORD_COLS))
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts
    ]
    return pmod(xxhash64(key), lit(block_count)), bit_masks
