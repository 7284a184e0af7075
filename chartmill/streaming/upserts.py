"""A Parquet table that supports streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.operators.skew import KeySet, salted_join
from chartmill.streaming.portions import (
    MICRO_BATCH_COLUMN,
    MicroBatchTable,
    MicroBatchRange,
)


class UpsertTable(MicroBatchTable):
    """A merge-on-read table that returns each key's rows from the latest micro-batch containing it.

    Write cost therefore scales with the size of the change rather than the table. A key may have
    multiple rows, which are replaced together.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]):
        super().__init__(spark, folder)
        self.key = key

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows of every key in `batch_df`. Compatible with `foreachBatch`."""
        self.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current snapshot, which is valid until the next compaction."""
        batch_ranges = self._live_spans()
        if not batch_ranges:
            raise FileNotFoundError(f"no portion has been stored in {self.folder}")
        return self._combine(batch_ranges).drop(MICRO_BATCH_COLUMN)

    def _combine(self, batch_ranges: Sequence[MicroBatchRange]) -> DataFrame:
        """Merge the given micro-batch ranges, keeping the latest rows for each key.

        The oldest folder is the largest, so it is scanned once and only filtered by newer keys.
        Rows in the newest folder cannot have been superseded, so they are not shuffled.
        """
        base_df = super()._combine(batch_ranges[:1])
        if len(batch_ranges) == 1:
            return base_df
        # Wrap the key in a struct for null-safe equality.
        key = F.struct(*self.key)
        updates_df = super()._combine(batch_ranges[1:]).withColumn("_key", key)
        unchanged_df = KeySet(updates_df.select("_key")).outside(
            base_df.withColumn("_key", key), "_key"
        )
        if len(batch_ranges) > 2:
            latest_batch_per_key = updates_df.groupBy("_key").agg(
                F.max(MICRO_BATCH_COLUMN).alias(MICRO_BATCH_COLUMN)
            )
            in_last_range = F.col(MICRO_BATCH_COLUMN) >= batch_ranges[-1].first
            intermediate_df = salted_join(
                updates_df.where(~in_last_range),
                latest_batch_per_key,
                ["_key", MICRO_BATCH_COLUMN],
            )
            updates_df = intermediate_df.unionByName(updates_df.where(in_last_range))
        return unchanged_df.unionByName(updates_df, allowMissingColumns=True).drop(
            "_key"
        )
