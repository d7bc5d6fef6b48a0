"""Prefilter rows that cannot be affected by a change, without a shuffle."""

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
    zeroifnull,
)

from starmart.scratch import materialize

# Maximum number of 64-bit words per filter. Bounds the broadcast size regardless of key count.
FILTER_WORDS = 2**19


class KeyFilter:
    """A single-hash Bloom filter over a table's ``keys``. Key matching is null-safe."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._keys = table.select(*keys).schema
        word_index, bit_mask = self._place()
        masks = table.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_mask")
        )
        self._masks = materialize(masks)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by key into (possible matches, definite non-matches).

        Hash collisions cause false positives, so possible matches still need an exact join.
        """
        word_index, bit_mask = self._place()
        joined = rows.join(broadcast(self._masks), word_index == col("_word"), "left")
        is_set = zeroifnull("_mask").bitwiseAND(bit_mask) != 0
        candidates = joined.filter(is_set)
        unmatched = joined.filter(~is_set)
        return candidates.select(*rows.columns), unmatched.select(*rows.columns)

    def _place(self) -> tuple[Column, Column]:
        # Cast before hashing, since equal numbers of different types hash differently.
        key_hash = xxhash64(
            *[col(key.name).try_cast(key.dataType) for key in self._keys]
        )
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
        )
        return pmod(shiftright(key_hash, 6), FILTER_WORDS), bit_mask
