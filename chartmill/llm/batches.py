"""Helpers for running NumPy code over a partition in size-bounded Arrow batches of text."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartmill.functions.rows import column
from chartmill.session import create_scratch_folder
from chartmill.settings import Setting
from chartmill.sources.files import HadoopFileSystem

# Intermediate arrays use tens of bytes per byte of text; slices of this size fit in the CPU cache.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 12

# Spark's default Arrow batches of text are much larger, and several copies of each are held
# off-heap and in Python.
BATCH_BYTES = Setting("spark.sql.execution.arrow.maxBytesPerBatch", 1 << 21)

Batches = Iterable[pa.RecordBatch]

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        queue = [(resources.files("chartmill"), "chartmill")]
        for entry, name in queue:
            if entry.is_dir():
                queue.extend(
                    (child, f"{name}/{child.name}") for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{create_scratch_folder(spark, 'library')}/chartmill-{uuid.uuid4().hex}.zip"
    HadoopFileSystem(spark).write_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a function from this package with `mapInArrow`, setting `BATCH_BYTES` if unset."""
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES.key, None) is None:
        spark.conf.set(*BATCH_BYTES)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused and would otherwise retain their peak memory in later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def slices(batches: Batches, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about `size` bytes or elements in the last column."""
    for batch in batches:
        values = batch.columns[-1]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        end_offsets = np.cumsum(length_func(values).fill_null(0).to_numpy())
        start = 0
        while start < len(end_offsets):
            last_row = np.searchsorted(
                end_offsets, size + (end_offsets[start - 1] if start else 0)
            )
            stop = min(int(last_row) + 1, start + SLICE_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def map_column(
    df: DataFrame,
    input_column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    fields: str,
    keep_columns: Sequence[str],
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to `input_column` and return `keep_columns` plus the computed `fields`.

    A computed column replaces a passthrough column of the same name.
    """
    computed_schema = StructType.fromDDL(fields)
    passthrough = [
        column(c) for c in keep_columns if c.lower() not in computed_schema.names
    ]
    schema = StructType([*df.select(*passthrough).schema, *computed_schema])

    def transform_batches(batches: Batches) -> Batches:
        for batch in slices(batches, size):
            *passthrough_arrays, values = batch.columns
            yield pa.record_batch(
                [*passthrough_arrays, *func(values)], names=schema.names
            )

    aliases = (f"column_{i}" for i in range(len(passthrough) + 1))
    return map_batches(
        df.select(*passthrough, column(input_column)).toDF(*aliases),
        transform_batches,
        schema,
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
