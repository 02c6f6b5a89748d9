"""A blocked Bloom filter for pre-filtering joins whose key set is too large to broadcast.

Each key sets two bits in one of a fixed number of 64-bit words. The non-zero words are stored in a
broadcast table whose size is bounded regardless of the key count. Rows without both bits set
cannot match and skip the shuffle. The remaining rows go through an exact join, so false positives
cost time but never change the result.

Spark's built-in runtime filters require a selective predicate on a small join side and cannot
return the rows they reject.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.runtime import materialise

# At most 32 MB of raw data. The false positive rate is about 1 in 40 with ten million keys.
BLOOM_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter backed by a ``table`` of at most ``words`` rows. Null is a valid key."""

    table: DataFrame
    words: int
    key_type: str

    @classmethod
    def of(cls, keys: DataFrame, num_words: int = BLOOM_FILTER_WORDS) -> BloomFilter:
        """Eagerly build a filter from single-column ``keys``. Hot keys shuffle one row per task."""
        (key_field,) = keys.schema
        word_index, bitmask = _place(F.col("key"), num_words)
        table = (
            keys.toDF("key")
            .groupBy(word_index.alias("word"))
            .agg(F.bit_or(bitmask).alias("bits"))
        )
        return cls(materialise(table), num_words, key_field.dataType.simpleString())

    def candidates(self, df: DataFrame, key: Column) -> DataFrame:
        """Return all matching rows plus any false positives. Equal keys get the same result."""
        return self._joined(df, key, "left_semi")

    def others(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the complement of ``candidates``: rows that definitely do not match."""
        return self._joined(df, key, "left_anti")

    def _joined(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        word_index, bitmask = _place(key.try_cast(self.key_type), self.words)
        # Make both column names longer than any in ``df`` to avoid collisions.
        prefix = "_" * max(map(len, df.columns))
        table = self.table.toDF(f"{prefix}word", f"{prefix}bits")
        is_set = F.col(f"{prefix}bits").bitwiseAND(bitmask) == bitmask
        return df.join(
            F.broadcast(table), (word_index == F.col(f"{prefix}word")) & is_set, how
        )


def _place(key: Column, num_words: int) -> tuple[Column, Column]:
    """Derive a key's word index and bitmask from disjoint bits of a single hash."""
    key_hash = F.xxhash64(key)
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    return F.shiftrightunsigned(key_hash, 12) % num_words, first_bit.bitwiseOR(
        second_bit
    )
