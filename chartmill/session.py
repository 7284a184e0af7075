"""Spark session setup, with helpers for shared scratch storage and parallel actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from chartmill.sources.files import HadoopFileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"
PARQUET_CODEC = "spark.sql.parquet.compression.codec"
MAX_PARALLEL_ACTIONS = 8

# These do not affect results, so the library also works in a session without them.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One open file per split lets a task write Gold without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One class loader and a larger codegen cache let stages and micro-batches reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_session(app_name: str = "chartmill") -> SparkSession:
    """Get or create the CLI session. Master, memory and partition counts come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any settings not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that uses Zstandard compression unless the session configures a codec.

    Records are mostly random IDs and free text, which Spark's default codec compresses poorly.
    """
    return df.write.option(
        "compression", df.sparkSession.conf.get(PARQUET_CODEC, "zstd")
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data, which must survive executor loss.

    On a cluster, configure it with `spark.checkpoint.dir`. Only a local session may leave it unset,
    in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="chartmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    HadoopFileSystem(spark).make_temporary_folder(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, truncating its lineage.

    Checkpoints may contain patient data, so they go to a scratch folder that is deleted on exit.
    """
    spark = df.sparkSession
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if not (checkpoint_dir and HadoopFileSystem(spark).is_own(checkpoint_dir)):
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))
    return df.checkpoint()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so straggler tasks don't leave the cluster idle.

    Waits for every action to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
