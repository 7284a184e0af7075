"""Deduplicate long substrings in a corpus using suffix and longest previous factor (LPF) arrays.

A single suffix array would shuffle every window of the corpus. Equal windows share an anchor, so
the array is built in independent partitions instead, and only for repeated anchors. Each task sorts
the suffixes of its segments and finds earlier matches from that order. Hashes are only used for
partitioning: every match is verified against the bytes.

An anchor with too many segments for one task is salted across partitions. Each partition resolves
its own later duplicates, and unresolved windows are searched again with their full content as the
anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartmill.functions.rows import column
from chartmill.llm.batches import (
    SLICE_ROWS,
    Batches,
    flatten_to_bytes,
    map_batches,
    slices,
)
from chartmill.llm.corpus import (
    evaluate_once,
    colocate_by_doc_id,
    digest,
    deduplicate_by_id,
    read_documents,
    materialize,
    encode_utf8,
    with_first_copy,
)
from chartmill.llm.postings import find_repeated_postings, estimate_task_count
from chartmill.llm.suffixes import (
    FIRST_COPY,
    LATER_COPY,
    UNMATCHED,
    SuffixArray,
    find_anchor_runs,
)
from chartmill.llm.vectors import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)
from chartmill.operators.skew import KeySet, lookup_join
from chartmill.operators.tables import union_all
from chartmill.session import default_settings
from chartmill.settings import HOT_KEY_ROWS

MIN_REPEAT_BYTES = 200
MIN_SUPPORTED_BYTES = 16
MEMORY_PER_SEGMENT_BYTE = 20
# Longer texts are split into overlapping chunks of this many windows each.
WINDOWS_PER_CHUNK = 1 << 18
# Avoids shuffling chunks that are bucketed by document when joining on document and offset.
BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def _split_into_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into (`doc_id`, `start`, `data`) chunks that contain each window exactly once."""

    def split_text(data: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            content = data.substr(start + 1, F.lit(WINDOWS_PER_CHUNK + window - 1))
            return F.struct(start.alias("start"), content.alias("data"))

        last_start = F.length(data) - window
        return F.when(
            last_start >= 0,
            F.transform(
                F.sequence(F.lit(0), last_start, F.lit(WINDOWS_PER_CHUNK)), build_chunk
            ),
        )

    return texts.select("doc_id", F.inline(evaluate_once(encode_utf8(), split_text)))


def _find_shared_runs(
    chunks: DataFrame, n_bytes: int, window: int, anchor_size: int
) -> DataFrame:
    """Return each chunk's `runs` with a repeated anchor, and their segments' total `n_bytes`."""

    def extract_postings(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        runs = find_anchor_runs(*flatten_to_bytes(batch["data"]), window, anchor_size)
        chunk_keys = {
            name: batch[name].to_numpy()[runs.row] for name in ("doc_id", "start")
        }
        details = {
            "skip": runs.start,
            "length": runs.windows + window - 1,
            "lead": runs.lead,
        }
        return {"key": runs.anchor_hash} | chunk_keys | details

    expected_postings = 2 * n_bytes / (window - anchor_size + 2)
    repeated = find_repeated_postings(
        chunks, extract_postings, ["start", "skip", "length", "lead"], expected_postings
    )
    n_salts = F.ceil(
        F.col("copies") / max(2, HOT_KEY_ROWS.get(chunks.sparkSession) // 4)
    )
    salted_key = F.hash("key", F.pmod(F.xxhash64("doc_id", "start", "skip"), n_salts))
    run = F.struct(
        "skip",
        "length",
        "lead",
        salted_key.alias("route"),
        (n_salts > 1).alias("split"),
    )
    return repeated.groupBy("doc_id", "start").agg(
        F.collect_list(run).alias("runs"), F.sum("length").alias("n_bytes")
    )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([data[start:end].tobytes() for start, end in bounds], pa.binary())


def _extract_segments(batches: Batches) -> Batches:
    for batch in slices(batches):
        data, offsets = flatten_to_bytes(batch["data"])
        all_runs = batch["runs"].flatten()
        all_chunk_ids = offsets_to_segment_ids(
            lengths_to_offsets(batch["runs"].value_lengths().to_numpy())
        )
        for i in range(0, len(all_chunk_ids), SLICE_ROWS):
            runs, chunk_ids = (
                all_runs[i : i + SLICE_ROWS],
                all_chunk_ids[i : i + SLICE_ROWS],
            )
            run_offsets, lengths = (
                runs.field(name).to_numpy() for name in ("skip", "length")
            )
            yield pa.record_batch(
                {name: runs.field(name) for name in ("route", "split", "lead")}
                | {"doc_id": batch["doc_id"].take(chunk_ids)}
                | {"start": batch["start"].to_numpy()[chunk_ids] + run_offsets}
                | {
                    "data": _extract_substrings(
                        data, offsets[chunk_ids] + run_offsets, lengths
                    )
                }
            )


def _match_segments(window: int, batches: Batches) -> Batches:
    """Yield spans of consecutive windows with the same match state.

    Only unresolved spans, which may still match in another partition, include their `data`.
    """
    batches = list(batches)
    if not batches:
        return
    segments = pa.concat_batches(batches).sort_by(
        [("doc_id", "ascending"), ("start", "ascending")]
    )
    data, offsets = flatten_to_bytes(segments["data"])
    window_states = SuffixArray.of(
        data, offsets, segments["lead"].to_numpy(), window
    ).copy_states(window)
    window_offsets = lengths_to_offsets(np.diff(offsets) - window + 1)
    window_segment_ids = offsets_to_segment_ids(window_offsets)
    bounds = find_run_offsets(window_segment_ids, window_states)
    segment_ids = window_segment_ids[bounds[:-1]]
    states = window_states[bounds[:-1]]
    span_offsets = bounds[:-1] - window_offsets[segment_ids]
    lengths = np.diff(bounds) + window - 1
    unresolved = (states != LATER_COPY) & segments["split"].to_numpy(
        zero_copy_only=False
    )[segment_ids]
    starts = segments["start"].to_numpy()[segment_ids] + span_offsets
    texts = _extract_substrings(
        data, (offsets[segment_ids] + span_offsets)[unresolved], lengths[unresolved]
    )
    spans = {
        "doc_id": segments["doc_id"].take(segment_ids),
        "start": starts.astype(np.int32),
        "end": (starts + lengths).astype(np.int32),
        "state": states,
        "data": pc.replace_with_mask(
            pa.nulls(len(states), pa.binary()), unresolved, texts
        ),
    }
    yield pa.record_batch(spans).filter(unresolved | (states != UNMATCHED))


def _find_repeated_spans(
    chunks: DataFrame, n_bytes: int | None, window: int
) -> Iterator[DataFrame]:
    """Yield the repeated spans in text chunks, given as `doc_id`, `start` and `data` columns."""
    anchor_size = window // 2
    while n_bytes:
        runs = materialize(_find_shared_runs(chunks, n_bytes, window, anchor_size))
        segment_bytes = runs.agg(F.sum("n_bytes")).first()[0] or 0
        n_tasks = estimate_task_count(
            chunks.sparkSession, segment_bytes * MEMORY_PER_SEGMENT_BYTE
        )
        candidate_chunks = KeySet(runs.select("doc_id")).thin_out(chunks, "doc_id")
        segments = map_batches(
            runs.join(candidate_chunks, ["doc_id", "start"]),
            _extract_segments,
            "route int, split boolean, lead int, doc_id long, start int, data binary",
        )
        spans = map_batches(
            segments.repartitionById(n_tasks, F.pmod("route", F.lit(n_tasks))),
            partial(_match_segments, window),
            "doc_id long, start int, end int, state tinyint, data binary",
        )
        with default_settings(chunks.sparkSession, BUCKETED_JOIN_CONF):
            spans = materialize(spans)
        yield spans.drop("data")
        chunks = spans.where("data IS NOT NULL").select("doc_id", "start", "data")
        anchor_size = window
        n_bytes = chunks.agg(F.sum(F.length("data"))).first()[0]


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.withColumn("after_gap", F.col("start") > prev_max_end)
    with_span_ids = with_gap_flags.withColumn(
        "span", F.count_if("after_gap").over(window_spec)
    )
    bounds = F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "bounds"
    )
    merged = with_span_ids.groupBy("doc_id", "span").agg(bounds)
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("bounds")).alias("spans")
    )


def _with_spans(docs: DataFrame, min_bytes: int, keep_first: bool) -> DataFrame:
    """Wrap each row in a `row` struct and add its UTF-8 `data` and the `spans` to remove."""
    if min_bytes < MIN_SUPPORTED_BYTES:
        raise ValueError(
            f"repeats must have at least {MIN_SUPPORTED_BYTES} bytes, not {min_bytes}"
        )
    docs = colocate_by_doc_id(docs)
    doc_id = F.col("doc_id").cast("long")
    start = F.lit(0).alias("start")

    # Exact duplicates of a whole text can skip the substring search.
    digests = docs.select(
        doc_id, start, F.octet_length("text").alias("end"), digest().alias("digest")
    )
    digests = materialize(digests.where(F.col("end") >= min_bytes))
    state = F.when(F.col("doc_id") > F.col("first_copy"), LATER_COPY).otherwise(
        FIRST_COPY
    )
    duplicates = with_first_copy(digests).where("first_copy IS NOT NULL")
    duplicates = materialize(
        duplicates.select("doc_id", "start", "end", state.alias("state"))
    )
    later_copies = KeySet(
        duplicates.where(F.col("state") == LATER_COPY).select("doc_id")
    )
    chunks = _split_into_chunks(
        later_copies.outside(docs.select(doc_id, "text"), "doc_id"), min_bytes
    )

    spans = union_all(
        [
            duplicates,
            *_find_repeated_spans(
                chunks, digests.agg(F.sum("end")).first()[0], min_bytes
            ),
        ]
    )
    spans_to_remove = spans.where(
        F.col("state") >= (LATER_COPY if keep_first else FIRST_COPY)
    )
    row = F.struct(*map(column, docs.columns)).alias("row")
    rows = docs.select(doc_id, row, encode_utf8().alias("data"))
    joined = lookup_join(
        rows, materialize(_merge_overlaps(spans_to_remove)), ["doc_id"], "left"
    )
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _remove_spans(whole_characters: bool) -> Column:
    """Return `data` as a string with `spans` removed.

    The result may contain partial UTF-8 characters unless `whole_characters` is set.
    """

    def snap_to_boundary(data: Column, offset: Column, step: int) -> Column:
        def boundary_or_null(pos: Column) -> Column:
            return F.when(
                ~data.substr(pos + 1, F.lit(1)).between(b"\x80", b"\xbf"), pos
            )

        candidates = (
            boundary_or_null(offset + step * n)
            for n in range(4 if whole_characters else 0)
        )
        return F.coalesce(*candidates, offset)

    def concat_gaps(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
        ends = F.concat(F.col("spans.start"), F.array(F.length(data)))
        gaps = F.zip_with(
            F.transform(starts, lambda start: snap_to_boundary(data, start, 1)),
            F.transform(ends, lambda end: snap_to_boundary(data, end, -1)),
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", gaps)

    return evaluate_once(F.col("data"), concat_gaps)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, keep_first: bool = True
) -> DataFrame:
    """Return each integer `doc_id` with its `n_bytes`, removed `spans` and remaining `kept_bytes`.

    A byte of the UTF-8 `text` is removed if it lies in a substring of `min_bytes` bytes that also
    occurs earlier, ordered by id and then offset, or anywhere else if `keep_first` is false.
    Matches may overlap but never cross document boundaries, and all are evaluated against the
    original input. Spans are maximal, sorted and half-open.

    A null text is treated as empty, and texts of any length are searched in full. Rows with a null
    id are dropped, and duplicate ids keep the row with the greatest text. Extra columns are
    ignored. Empty input gives empty output.
    """
    with_spans = _with_spans(
        deduplicate_by_id(docs.select("doc_id", "text")), min_bytes, keep_first
    )
    kept_bytes = (
        _remove_spans(whole_characters=False).cast("binary").alias("kept_bytes")
    )
    return with_spans.select(
        "doc_id", F.length("data").cast("long").alias("n_bytes"), "spans", kept_bytes
    )


def drop_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove from `text` the later duplicates that `remove_repeated_substrings` finds.

    A character is removed entirely if any of its bytes is, and rows that lose all their text are
    dropped. `n_chars` is updated if present. Rows with a null id pass through unchanged.
    """
    with_spans = _with_spans(deduplicate_by_id(docs), min_bytes, keep_first=True)
    is_unchanged = F.size("spans") == 0
    text = _remove_spans(whole_characters=True)
    updated_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    remaining = (
        with_spans.where(is_unchanged | (text != "")).select(row).select("row.*")
    )
    return remaining.union(docs.where("doc_id IS NULL"))


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is duplicated, with a digest of its unique content."""
    deduplicated = remove_repeated_substrings(
        read_documents(spark, data_dir), keep_first=False
    )
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
