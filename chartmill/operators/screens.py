"""Bloom filtering of rows by key at scan time, for key sets of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.session import materialize
from chartmill.settings import BROADCAST_BYTES

BITS_PER_KEY = 3

# Bytes that one word and its index count towards the broadcast limit.
WORD_BYTES = 96


class KeyBloomFilter:
    """A Bloom filter over a single-column DataFrame's non-null values, stored as 64-bit words.

    Use it instead of a `KeySet` when false positives are acceptable. It is always small enough to
    broadcast, so the probe side is never shuffled. Rows with the same key are kept or dropped
    together. There are no false negatives, and the false positive rate rises as the filter fills.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys.dropna()
        self._size = max(1, BROADCAST_BYTES.get(keys.sparkSession) // WORD_BYTES)
        word_index, mask = self._place("key")
        grouped = self.keys.toDF("key").groupBy(word_index.alias("_word"))
        self._words = materialize(grouped.agg(F.bit_or(mask).alias("_bits")))

    def thin_out(self, df: DataFrame, key: str) -> DataFrame:
        """Keep rows whose key might be in the filter. Both sides must have the same key type."""
        word_index, mask = self._place(key)
        might_contain = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self._words), might_contain, "left_semi")

    inside = thin_out

    def _place(self, key: str) -> tuple[Column, Column]:
        """Return the key's word index and its bitmask within that word."""
        key_hash = F.xxhash64(key)
        positions = (
            F.pmod(F.hash(key_hash, F.lit(n)), F.lit(64)) for n in range(BITS_PER_KEY)
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in positions
        )
        return F.pmod(key_hash, F.lit(self._size)), reduce(Column.bitwiseOR, masks)
