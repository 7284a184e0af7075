"""Tests that corpus partitioning and bucketing change query plans without changing results."""

import random

import pytest

from chartmill.llm.corpus import colocate_by_doc_id, read_table, repartition_if_small
from chartmill.llm.decontamination import benchmark_contamination
from chartmill.llm.near_duplicates import drop_near_duplicates
from chartmill.llm.quality_rules import quality_verdicts
from chartmill.llm.repeats import drop_repeats
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    BLANK_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_colocation_is_skipped_when_ids_can_be_broadcast(spark):
    docs = documents(spark, [(1, "some words")])
    assert colocate_by_doc_id(docs) is docs


@pytest.mark.parametrize("drop", [drop_near_duplicates, drop_repeats])
def test_large_corpus_shuffles_only_ids(spark, as_if_huge, drop):
    text = generate_text(random.Random(1), 100)
    expected = [(1, text), (None, text), *enumerate(BLANK_TEXTS, 2)]
    docs = with_conflicting_columns(
        documents(spark, [*expected, expected[0], (9, text)]), "row data spans _salt"
    )
    tables_before = spark.catalog.listTables()
    result = drop(docs)
    plan = get_physical_plan(result)
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert spark.catalog.listTables() == tables_before
    assert result.dtypes == docs.dtypes
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_repartitions_only_tables_with_few_small_files(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for name, num_files in (("few", 1), ("many", num_cores)):
        spark.range(1000, numPartitions=num_files).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
        df = repartition_if_small(read_table(spark, str(tmp_path), name))
        assert ("Exchange" in get_physical_plan(df)) == (2 * num_files <= num_cores)


@pytest.mark.parametrize("query", [quality_verdicts, benchmark_contamination])
def test_builtin_expression_operators_do_not_use_rdd_api(
    spark, sample_dir, monkeypatch, query
):
    monkeypatch.setattr(type(spark.range(0)), "rdd", None)
    assert (
        query(spark, sample_dir).count()
        == read_table(spark, sample_dir, "documents").count()
    )
