"""Find duplicate hash keys among the postings extracted from a corpus.

There is about one posting per word, and most are unique. Shuffling them as rows would move several
times the corpus size, so they are packed into compressed blocks of about six bytes per posting, and
only the duplicates become rows. Each task has a bounded fan-out. With more partitions than that,
blocks are repartitioned over multiple shuffle stages, so they stay full at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm.batches import Batches, map_batches, slices
from chartmill.llm.vectors import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from chartmill.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS, Setting

# Per-task working memory budget for postings or suffixes.
TASK_BYTES = Setting("spark.chartmill.llm.taskBytes", 80 * 1024 * 1024)
BYTES_PER_POSTING = 80

MAX_FAN_OUT = 2048
POSTINGS_PER_FLUSH = 1 << 19
RUNS_PER_BATCH = 1 << 14

# Keys outside the top 65,536 each account for under 1/65,536 of the postings and are not salted.
MAX_HOT_KEYS = 1 << 16
# Expected number of occurrences in the document sample for a key right at the hot-key threshold.
HOT_KEY_SAMPLE_COUNT = 16

# Returns a batch's postings as arrays: an unsigned 64-bit `key`, `doc_id` and the detail columns.
PostingExtractor = Callable[[pa.RecordBatch], Mapping[str, np.ndarray]]


def estimate_task_count(spark: SparkSession, working_bytes: float) -> int:
    """Return a task count high enough to use the cluster and bound per-task memory."""
    return max(
        SHUFFLE_PARTITIONS.get(spark), math.ceil(working_bytes / TASK_BYTES.get(spark))
    )


def _hot_keys(rows: DataFrame, extractor: PostingExtractor) -> pa.Table:
    """Estimate the most frequent keys from a document sample. They only affect load balancing."""
    min_copies = HOT_KEY_ROWS.get(rows.sparkSession)
    stride = max(1, min_copies // HOT_KEY_SAMPLE_COUNT)

    def extract_keys(batches: Batches) -> Batches:
        for batch in slices(batches):
            postings = extractor(batch)
            yield pa.record_batch(
                {"key": postings["key"].view(np.int64), "doc_id": postings["doc_id"]}
            )

    sampled_keys = map_batches(
        rows.where(F.xxhash64("doc_id") % stride == 0),
        extract_keys,
        "key long, doc_id long",
    )
    doc_set_hash = F.bit_xor(F.xxhash64("doc_id")).alias("holders")
    counts = sampled_keys.groupBy("key").agg(
        (F.count("*") * stride).alias("copies"), doc_set_hash
    )
    hot_keys = counts.where(F.col("copies") > min_copies).orderBy(
        F.desc("copies"), "key"
    )
    return hot_keys.limit(MAX_HOT_KEYS).toArrow()


def _buffer_postings(
    postings: Iterable[Mapping[str, np.ndarray]],
) -> Iterator[pa.Table]:
    buffer, size = [], 0
    for arrays in postings:
        buffer.append(pa.record_batch(arrays))
        size += len(arrays["key"])
        if size >= POSTINGS_PER_FLUSH:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if size:
        yield pa.Table.from_batches(buffer)


def _compress_records(records: np.ndarray) -> bytes:
    """Transpose records into byte planes and compress them. Most planes are nearly constant."""
    return zstandard.compress(
        records.view(np.uint8).reshape(len(records), -1).T.tobytes(), 1
    )


def _decompress_records(batches: Batches, record_dtype: np.dtype) -> np.ndarray:
    records = bytearray()
    for batch in batches:
        for block in batch["parcel"].tolist():
            planes = np.frombuffer(zstandard.decompress(block), np.uint8)
            records += planes.reshape(record_dtype.itemsize, -1).T.tobytes()
    return np.frombuffer(records, record_dtype)


def _partition_records(
    records: np.ndarray, range_size: int, n_tasks: int
) -> pa.RecordBatch:
    """Build one block per range of `range_size` target partitions, routed to one task in the range.

    The task is chosen from the source partition id alone, so routing is stable across task retries.
    """
    range_ids = records["home"] // range_size
    order = np.argsort((range_ids - range_ids.min()).astype(np.uint16), kind="stable")
    bounds = find_run_offsets(range_ids[order])
    blocks = [
        _compress_records(records.take(order[start:end]))
        for start, end in pairwise(bounds)
    ]
    range_starts = range_ids[order[bounds[:-1]]] * range_size
    target_tasks = range_starts + TaskContext.get().partitionId() % np.minimum(
        range_size, n_tasks - range_starts
    )
    return pa.record_batch({"task": target_tasks, "parcel": blocks})


def find_repeated_postings(
    rows: DataFrame,
    extractor: PostingExtractor,
    details: Sequence[str],
    expected_postings: float,
) -> DataFrame:
    """Return all postings with a duplicate key, with a false positive rate of about 1 in 4,000.

    The output has `doc_id`, the 32-bit `details` columns, and three columns that are the same for
    equal keys: a shortened `key`, its occurrence count `copies`, and `holders`, a hash of the
    documents that contain it. `expected_postings` is the approximate total number of postings.

    Postings of a hot key are known duplicates and need not be colocated. They are partitioned by
    document instead, and their `copies` and `holders` are the estimates from the hot-key sample.
    """
    n_tasks = estimate_task_count(
        rows.sparkSession, expected_postings * BYTES_PER_POSTING
    )
    n_stages = max(1, math.ceil(math.log(n_tasks, MAX_FAN_OUT)))
    first_range_size, *range_sizes = (
        math.ceil(n_tasks ** (1 / n_stages)) ** n for n in reversed(range(n_stages))
    )
    hot_keys = rows.sparkSession.sparkContext.broadcast(_hot_keys(rows, extractor))
    fields = {"key": "int", "doc_id": "long"} | dict.fromkeys(details, "int")
    field_dtypes = [
        (name, "<i8" if sql_type == "long" else "<i4")
        for name, sql_type in fields.items()
    ]
    record_dtype = np.dtype([*field_dtypes, ("home", "<i4"), ("is_hot", "?")])

    def pack_postings(batches: Batches) -> Batches:
        for postings in _buffer_postings(map(extractor, slices(batches))):
            records = np.empty(len(postings), record_dtype)
            for name in fields:
                records[name] = postings[name].to_numpy()
            keys = postings["key"].to_numpy()
            ranks = (
                pc.index_in(keys.view(np.int64), hot_keys.value["key"])
                .fill_null(-1)
                .to_numpy()
            )
            # A key's upper 32 bits select its partition, so only the lower 32 need to be shuffled.
            partition_keys, is_hot = keys >> 32, ranks >= 0
            partition_keys[is_hot], records["key"][is_hot] = (
                mix64(records["doc_id"][is_hot]),
                ranks[is_hot],
            )
            records["home"], records["is_hot"] = partition_keys % n_tasks, is_hot
            yield _partition_records(records, first_range_size, n_tasks)

    def repartition_blocks(range_size: int, batches: Batches) -> Batches:
        records = _decompress_records(batches, record_dtype)
        if len(records):
            yield _partition_records(records, range_size, n_tasks)

    def to_batch(
        records: np.ndarray, counts: np.ndarray, doc_set_hashes: np.ndarray
    ) -> pa.RecordBatch:
        columns = {name: records[name].copy() for name in fields}
        return pa.record_batch(
            columns | {"copies": counts, "holders": doc_set_hashes.view(np.int64)}
        )

    def find_duplicates(batches: Batches) -> Batches:
        records = _decompress_records(batches, record_dtype)
        hot_records = records.compress(records["is_hot"])
        order = np.flatnonzero(~records["is_hot"])
        if len(hot_records):
            estimates = (
                hot_keys.value[name].to_numpy()[hot_records["key"]]
                for name in ("copies", "holders")
            )
            yield to_batch(hot_records, *estimates)
        keys = records["key"].copy()
        order = order[np.argsort(keys[order])]
        bounds = find_run_offsets(keys[order])
        counts = np.diff(bounds)
        duplicate_runs = np.flatnonzero(counts > 1)
        for batch_start in range(0, len(duplicate_runs), RUNS_PER_BATCH):
            runs = duplicate_runs[batch_start : batch_start + RUNS_PER_BATCH]
            sizes = counts[runs]
            duplicates = records.take(order[concat_ranges(bounds[runs], sizes)])
            doc_set_hashes = np.add.reduceat(
                mix64(~duplicates["doc_id"]), lengths_to_offsets(sizes)[:-1]
            )
            yield to_batch(
                duplicates, np.repeat(sizes, sizes), np.repeat(doc_set_hashes, sizes)
            )

    for stage in (
        pack_postings,
        *(partial(repartition_blocks, range_size) for range_size in range_sizes),
    ):
        rows = map_batches(rows, stage, "task int, parcel binary").repartitionById(
            n_tasks, "task"
        )
    columns = [*map(" ".join, fields.items()), "copies long", "holders long"]
    return map_batches(rows, find_duplicates, ", ".join(columns))
