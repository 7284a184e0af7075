"""Tuning settings, read from the Spark session config so they can be set with `--conf`."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key with at most this many rows is never worth splitting across tasks.
HOT_KEY_ROWS = Setting("spark.chartmill.hotKeyRows", 5_000)

# A lookup table is broadcast only if its measured size is within this limit.
BROADCAST_BYTES = Setting("spark.chartmill.broadcastBytes", 64 * 1024 * 1024)

# Target amount of note text per topic model task, regardless of the number of notes.
TOPIC_TASK_BYTES = Setting("spark.chartmill.topicTaskBytes", 16 * 1024 * 1024)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
