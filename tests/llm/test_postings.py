"""Tests for duplicate key detection, with and without multi-stage shuffles and hot keys."""

from collections import Counter

import pytest

from chartmill.llm import postings
from chartmill.llm.vectors import mix64
from chartmill.settings import HOT_KEY_ROWS
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.texts import documents
from tests.sessions import session_settings


@pytest.mark.parametrize(("fan_out", "shuffles"), [(2048, 1), (3, 3)])
def test_finds_duplicate_keys_and_spreads_hot_key_across_partitions(
    spark, monkeypatch, fan_out, shuffles
):
    def build_postings(batch):
        return {
            "key": mix64(batch["text"].cast("int64").to_numpy()),
            "doc_id": batch["doc_id"].to_numpy(),
        }

    keys = [7] * 1000 + [i**2 % 4001 for i in range(1000, 3000)]
    key_counts = Counter(keys)
    monkeypatch.setattr(postings, "MAX_FAN_OUT", fan_out)
    with session_settings(
        spark, {HOT_KEY_ROWS.key: 12, postings.TASK_BYTES.key: 22_000}
    ):
        duplicates_df = postings.find_repeated_postings(
            documents(spark, enumerate(map(str, keys))), build_postings, [], 3000
        )
    assert get_physical_plan(duplicates_df).count("Exchange") == shuffles
    expected = [
        (doc_id, key_counts[key])
        for doc_id, key in enumerate(keys)
        if key_counts[key] > 1
    ]
    rows = duplicates_df.selectExpr(
        "doc_id", "copies", "spark_partition_id() AS task"
    ).collect()
    assert_same_rows([row[:2] for row in rows], expected)
    assert max(Counter(row.task for row in rows).values()) < 400
