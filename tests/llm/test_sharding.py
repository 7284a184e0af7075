"""Tests for shard lookup table balance and stability, and for writing shards."""

from collections import Counter

import pytest

from chartmill.llm.sharding import (
    NUM_SHARDS,
    assign_shards,
    fill_lookup_table,
    preference_order,
    make_shard_names,
    sharded_documents,
    write_shards,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    BLANK_TEXTS,
    documents,
    read_stored_rows,
    with_conflicting_columns,
)


def test_assigns_slots_round_robin_in_preference_order():
    shard_names = make_shard_names(5)
    expected = [None] * 53
    for i in range(53):
        preferences = list(preference_order(shard_names[i % 5], 53))
        assert sorted(preferences) == list(range(53))
        expected[
            min(
                (slot for slot in preferences if not expected[slot]),
                key=preferences.index,
            )
        ] = shard_names[i % 5]
    assert fill_lookup_table(shard_names[::-1] + shard_names, 53) == expected


def test_lookup_table_is_balanced_and_adding_shard_remaps_few_slots():
    before = fill_lookup_table(make_shard_names(64))
    after = fill_lookup_table(make_shard_names(65))
    assert set(Counter(before).values()) == {1024, 1025}
    assert sum(old != new for old, new in zip(before, after)) < 1.5 * len(before) / 65


@pytest.mark.parametrize(
    ("count", "size"), [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(count, size):
    with pytest.raises(ValueError):
        fill_lookup_table(make_shard_names(count), size)


def test_sample_documents_are_sharded_by_lookup_table(spark, sample_dir):
    rows = sharded_documents(spark, sample_dir).collect()
    lookup_table = fill_lookup_table(make_shard_names(NUM_SHARDS))
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    source_rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [(row.doc_id, row.n_bytes) for row in rows],
        [(doc_id, len(text.encode())) for doc_id, text in source_rows],
    )


def test_assigns_edge_case_rows_without_shuffle(spark, tmp_path):
    rows = [
        *enumerate(BLANK_TEXTS),
        (None, "a"),
        (None, "b"),
        (5, "x" * 1_000_000),
        (5, "c"),
        (5, "c"),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows), "slot shard"),
        make_shard_names(9),
        size=101,
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(sharded_df)
    written_df = write_shards(sharded_df, str(tmp_path / "odd"))
    assert_same_rows(written_df.select("doc_id", "text"), rows)
    assert written_df.select("doc_id", "shard").distinct().count() == 5
    assert write_shards(sharded_df.limit(0), str(tmp_path / "empty")).collect() == []
