"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartmill.llm.batches import flatten_to_bytes
from chartmill.llm.repeats import (
    remove_repeated_substrings,
    drop_repeats,
    repeated_substring_removal,
)
from chartmill.llm.suffixes import SuffixArray, find_anchor_runs
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    BLANK_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)


def get_sliding_windows(data, size):
    return [data[pos : pos + size] for pos in range(len(data) - size + 1)]


def brute_force_remove_repeats(rows, size, keep_first):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in sorted(rows)]
    window_counts = Counter(
        hash(window)
        for _, data in encoded_rows
        for window in get_sliding_windows(data, size)
    )
    seen = set()
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for pos, window_hash in enumerate(map(hash, get_sliding_windows(data, size))):
            if window_counts[window_hash] > 1:
                if window_hash in seen or not keep_first:
                    removal_mask[pos : pos + size] = b"x" * size
                seen.add(window_hash)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def make_repetitive_rows(size):
    rng = random.Random(size)
    passage = generate_text(rng, 70)
    base_text = generate_text(rng, 200)
    block = rng.randbytes(size).hex()
    texts = [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, rng.randint(0, 5))}"
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(20)]
    texts += ["a" * 3 * size, "b" * size, "c" * (size + 1), "éx " * size, *BLANK_TEXTS]
    texts += [
        f"<{block[:size]}>",
        f"[{block[:size]}]",
        block[size + 1 :],
        block[size + 1 :],
    ]
    texts += [2 * generate_text(rng, 50)]
    rng.shuffle(texts)
    return list(enumerate(texts, -3))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a" * 5, "ab", "b", "\0"])).map("".join), min_size=1
    )
)
def test_longest_previous_factors_of_anchored_segments(texts):
    texts, size = [text.encode() for text in [*texts, "a" * 20]], 16
    runs = find_anchor_runs(*flatten_to_bytes(pa.array(texts)), size, 8)
    segments = [
        texts[row][start : start + n_windows + size - 1]
        for row, start, n_windows in zip(*runs[:3])
    ]
    windows = [
        window for segment in segments for window in get_sliding_windows(segment, size)
    ]
    assert windows == [
        window for text in texts for window in get_sliding_windows(text, size)
    ]

    anchor_offsets = [
        offset - i
        for offset, n_windows in zip(runs.lead, runs.windows)
        for i in range(n_windows)
    ]
    suffix_array = SuffixArray.of(
        *flatten_to_bytes(pa.array(segments)), runs.lead, size
    )
    lengths, _ = suffix_array.longest_previous_factors(shortest=1)
    for pos, window in enumerate(windows):
        previous_windows = (
            other
            for other, offset in zip(windows[:pos], anchor_offsets)
            if offset == anchor_offsets[pos]
        )
        assert lengths[pos] == max(
            (len(os.path.commonprefix([window, w])) for w in previous_windows),
            default=0,
        )
        assert (lengths[pos] == size) == (window in windows[:pos])


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_remove_repeats(
            rows, 200, keep_first=False
        )
    ]
    assert_same_rows(repeated_substring_removal(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("size", "keep_first"), [(200, False), (200, True), (17, True)]
)
def test_hot_keys_split_across_tasks_match_brute_force(
    spark, as_if_huge, size, keep_first
):
    rows = make_repetitive_rows(size)
    deduplicated_df = remove_repeated_substrings(
        documents(spark, rows), size, keep_first
    )
    assert_same_rows(
        deduplicated_df, brute_force_remove_repeats(rows, size, keep_first)
    )


def test_edge_case_rows_preserve_schema_and_utf8_boundaries(spark):
    rng = random.Random(8)
    passage = rng.randbytes(110).hex()
    long_text = generate_text(rng, 200_000)
    # In UTF-8, é and è share their first byte, and é and ĩ share their last byte.
    rows = [
        (1, f"é{passage}é"),
        (2, f"xĩ{passage}èy"),
        (3, passage),
        (4, 2 * long_text),
    ]
    rows += [(5, "z" * 300_000), *enumerate(BLANK_TEXTS, 6), (None, passage)]
    docs_df = documents(spark, [*rows, rows[0], (1, None)]).withColumn(
        "n_chars", F.length("text")
    )
    docs_df = with_conflicting_columns(docs_df, "data row spans start end digest state")
    deduplicated_df = drop_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [rows[0], (2, "xy"), (4, long_text), (5, "z"), *rows[5:]]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_chars", "spans"),
        [
            (doc_id, text, None if text is None else len(text), "extra")
            for doc_id, text in expected
        ],
    )


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_substrings(documents(spark, []), min_bytes=8)
