"""Read exports as streams and start the queries that consume them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chartmill.session import default_settings, is_local
from chartmill.settings import SHUFFLE_PARTITIONS
from chartmill.sources.lake import Lake, conform_schema
from chartmill.sources.schemas import history_schema
from chartmill.streaming.upserts import UpsertTable

STREAM_DEFAULTS = {
    # Late exports are always accepted, so most state never expires. Keep it on disk, off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job's output waits for a watermark, so state eviction can wait for the next micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Prevents queries started from different threads from unsetting each other's session defaults.
_QUERY_START_LOCK = Lock()


def read_history_stream(
    spark: SparkSession,
    input_path: str,
    export: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in `input_path`, using the export's history schema."""
    reader = spark.readStream.schema(history_schema(export))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_path)


def stream_bronze(lake: Lake, export: str) -> DataFrame:
    """Stream a Bronze table. It must be append-only: an overwritten batch would be read again."""
    reader = lake.spark.readStream.schema(lake.read_batches(export).schema)
    return conform_schema(export, reader.parquet(lake.bronze_folder(export)))


@dataclass(frozen=True)
class StreamRunConfig:
    """The checkpoint location (on shared storage) and trigger of a streaming query.

    Without an `interval` such as "1 minute", the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def part(self, name: str) -> StreamRunConfig:
        """Return a config with a separate checkpoint for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, which snapshots the session configuration at startup."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        defaults = dict(STREAM_DEFAULTS)
        if is_local(spark):
            # Spark would otherwise open 200 state stores per operator on a single machine.
            defaults[SHUFFLE_PARTITIONS.key] = str(
                spark.sparkContext.defaultParallelism
            )
        with _QUERY_START_LOCK, default_settings(spark, defaults):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)

    def append(
        self, df: DataFrame, output_path: str, *partition_by: str
    ) -> StreamingQuery:
        """Append a stream to a Parquet table, whose metadata log hides uncommitted files."""
        writer = df.writeStream.format("parquet").option("path", output_path)
        return self.start(df.sparkSession, writer.partitionBy(*partition_by))

    def upsert(
        self, aggregated_df: DataFrame, output_path: str, key_columns: Sequence[str]
    ) -> StreamingQuery:
        """Upsert each micro-batch's updated groups into the `UpsertTable` at `output_path`."""
        spark = aggregated_df.sparkSession
        writer = aggregated_df.writeStream.outputMode("update")
        return self.start(
            spark,
            writer.foreachBatch(UpsertTable(spark, output_path, key_columns).upsert),
        )
