"""Stream history, bucketed so that each micro-batch reads only the partitions it needs."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartmill.session import create_parquet_writer
from chartmill.settings import SHUFFLE_PARTITIONS
from chartmill.streaming.portions import (
    MICRO_BATCH_COLUMN,
    MicroBatchTable,
    MicroBatchRange,
)


class BucketedHistoryTable(MicroBatchTable):
    """A history table partitioned by `export` and `bucket`, and sorted by `key`.

    `schema` describes the rows before the caller adds the `bucket` column.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        super().__init__(spark, folder)
        self._schema = (
            StructType(list(schema))
            .add("bucket", "long")
            .add(MICRO_BATCH_COLUMN, "long")
        )

    def bucket_count(self) -> int:
        """Return the hash bucket count, fixed to the shuffle partition count on first use."""
        path = f"{self.folder}/_buckets.json"
        if not self._files.read_status(path):
            self._files.write_status(
                path, {"count": SHUFFLE_PARTITIONS.get(self.spark)}
            )
        return self._files.read_status(path)["count"]

    def read(self, export: str, buckets: Collection[int]) -> DataFrame:
        """Read an export's rows from the given buckets without scanning other partitions."""
        folder_maps = (
            self._bucket_folders(batch_range, export)
            for batch_range in self._live_spans()
        )
        return self._open(
            [folders[b] for folders in folder_maps for b in buckets if b in folders]
        )

    def read_portion(self, export: str, batch_id: int) -> DataFrame:
        """Read an export's rows from micro-batch `batch_id`, which must be the latest."""
        return self._open(
            list(
                self._bucket_folders(
                    MicroBatchRange(batch_id, batch_id), export
                ).values()
            )
        )

    def buckets_of(self, batch_id: int) -> set[int]:
        """Return the non-empty buckets of micro-batch `batch_id`, which must be the latest."""
        batch_range = MicroBatchRange(batch_id, batch_id)
        exports = self._files.partition_values(self._path(batch_range), "export")
        return {
            bucket
            for export in exports
            for bucket in self._bucket_folders(batch_range, export)
        }

    def _bucket_folders(
        self, batch_range: MicroBatchRange, export: str
    ) -> dict[int, str]:
        parent = f"{self._path(batch_range)}/export={export}"
        buckets = self._files.partition_values(parent, "bucket")
        return {int(bucket): f"{parent}/bucket={bucket}" for bucket in buckets}

    def _open(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema).option("basePath", self.folder)
        return reader.parquet(*folders).select(self._schema.names)

    def _combine(self, batch_ranges: Sequence[MicroBatchRange]) -> DataFrame:
        return self._open(list(map(self._path, batch_ranges)))

    def _write(self, df: DataFrame, path: str) -> None:
        partition_cols = ["export", "bucket"]
        sorted_df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols, "key"
        )
        writer = create_parquet_writer(sorted_df).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(path, "overwrite", partition_cols)
