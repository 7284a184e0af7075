"""Parquet tables that a stream appends micro-batches to, compacting them as they accumulate."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.session import create_parquet_writer
from chartmill.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

# Holds the ID of the micro-batch that each stored row arrived in.
MICRO_BATCH_COLUMN = "_portion"

# Number of same-level folders compacted into one. A table of n micro-batches therefore has fewer
# than 8 log8(n) folders, and each row is rewritten at most log8(n) times.
FAN_IN = 8


class MicroBatchRange(NamedTuple):
    """The inclusive range of micro-batch IDs stored in a folder."""

    first: int
    last: int

    @property
    def level(self) -> int:
        """The number of compaction rounds needed to produce a range of this length."""
        return ((self.last - self.first + 1).bit_length() - 1) // (
            FAN_IN.bit_length() - 1
        )


class MicroBatchTable:
    """A single-writer table stored in folders named `portions=<first>-<last>`.

    Readers use the committed folders with the widest ranges, so an interrupted compaction does not
    affect them. A micro-batch replayed after a failure only overwrites its own folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = HadoopFileSystem(spark)

    def append(self, rows: DataFrame, portion: int) -> None:
        """Write the micro-batch with ID `portion`, first compacting earlier ones if needed."""
        while True:
            latest_ranges = [
                batch_range
                for batch_range in self._live_spans()
                if batch_range.last < portion
            ][-FAN_IN:]
            if (
                len(latest_ranges) < FAN_IN
                or latest_ranges[0].level > latest_ranges[-1].level
            ):
                break
            self._fold(latest_ranges)
        self._store(
            rows.withColumn(MICRO_BATCH_COLUMN, F.lit(portion).cast("long")),
            MicroBatchRange(portion, portion),
        )

    def compact(self) -> None:
        """Compact the table into one folder. Stop the stream first; it can resume afterwards."""
        batch_ranges = self._live_spans()
        if len(batch_ranges) > 1:
            self._fold(batch_ranges)

    def _fold(self, batch_ranges: Sequence[MicroBatchRange]) -> None:
        """Compact folders into one. Cleanup of earlier runs' folders is left to retention rules."""
        self._store(
            self._combine(batch_ranges),
            MicroBatchRange(batch_ranges[0].first, batch_ranges[-1].last),
        )
        stale_paths = [
            path
            for path in map(self._path, batch_ranges)
            if not self._files.remove_if_own(path)
        ]
        if stale_paths:
            log.info(
                "These folders are no longer read and may be deleted: %s", stale_paths
            )

    def _store(self, rows: DataFrame, batch_range: MicroBatchRange) -> None:
        self._files.claim(self._path(batch_range))
        self._write(rows, self._path(batch_range))

    def _path(self, batch_range: MicroBatchRange) -> str:
        return f"{self.folder}/portions={batch_range.first}-{batch_range.last}"

    def _live_spans(self) -> list[MicroBatchRange]:
        partition_values = self._files.partition_values(self.folder, "portions")
        batch_ranges = (
            MicroBatchRange(*map(int, value.split("-"))) for value in partition_values
        )
        active_ranges: list[MicroBatchRange] = []
        for batch_range in sorted(batch_ranges, key=lambda r: (r.first, -r.last)):
            is_covered = active_ranges and batch_range.first <= active_ranges[-1].last
            if not is_covered and self._files.is_committed(self._path(batch_range)):
                active_ranges.append(batch_range)
        return active_ranges

    def _write(self, rows: DataFrame, path: str) -> None:
        create_parquet_writer(rows).parquet(path, mode="overwrite")

    def _combine(self, batch_ranges: Sequence[MicroBatchRange]) -> DataFrame:
        """Read the given micro-batch ranges as a single DataFrame."""
        return self.spark.read.parquet(*map(self._path, batch_ranges))
