"""Deduplication for streams with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.rows import hash_columns

NUM_DEDUP_BUCKETS = 256


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per key, with no watermark. The state store holds only key hashes.

    Streaming `dropDuplicates` shuffles all rows for a key to one task with no partial aggregation,
    so a salted first pass reduces each key to one row per salt value. The salt is derived from the
    input partition ID, because nothing else distinguishes exact duplicates.
    """
    salt = F.pmod(F.spark_partition_id(), NUM_DEDUP_BUCKETS)
    return (
        stream.withColumns({"_key": hash_columns(key_cols), "_lane": salt})
        .dropDuplicates(["_key", "_lane"])
        .dropDuplicates(["_key"])
        .drop("_key", "_lane")
    )
