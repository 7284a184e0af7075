"""Deterministic train/val/test splits by key hash, so assignments stay stable as data grows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLITS = ("train", "val", "test")
NUM_BUCKETS = 100

# `conv` is limited to 64 bits, so the 32-digit hex digest is converted in 12-digit words.
_DIGEST_DIGITS = 32
_WORD_DIGITS = 12


@dataclass(frozen=True)
class SplitRatios:
    """Fractions for the train and val splits; the remainder goes to test."""

    train: float = 0.70
    val: float = 0.15

    def __post_init__(self) -> None:
        if not (self.train >= 0 and self.val >= 0 and self.train + self.val <= 1):
            raise ValueError(
                f"ratios must not be negative or add up to more than 1: {self}"
            )

    @property
    def cut_points(self) -> tuple[int, int]:
        """Return the first val and test buckets. Values truncate: 0.7 and 0.2 give 70 and 89."""
        return int(NUM_BUCKETS * self.train), int(NUM_BUCKETS * (self.train + self.val))


DEFAULT_RATIOS = SplitRatios()


def hash_bucket(key: Column | str) -> Column:
    """Return the key's MD5 digest, interpreted as an unsigned 128-bit integer, modulo 100."""
    digest = F.md5(key)
    total = F.lit(0)
    for start in range(0, _DIGEST_DIGITS, _WORD_DIGITS):
        word = F.conv(F.substring(digest, start + 1, _WORD_DIGITS), 16, 10).cast("long")
        remaining_digits = max(0, _DIGEST_DIGITS - start - _WORD_DIGITS)
        total += word * pow(16, remaining_digits, NUM_BUCKETS)
    return F.pmod(total, NUM_BUCKETS).cast("int")


def bucket_to_split(bucket: Column, ratios: SplitRatios = DEFAULT_RATIOS) -> Column:
    """Map a bucket to its split name, or to null if the bucket is null."""
    val_start, test_start = ratios.cut_points
    split_index = (bucket >= val_start).cast("int") + (bucket >= test_start).cast("int")
    return F.get(F.lit(list(SPLITS)), split_index)
