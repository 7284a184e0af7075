"""End-to-end tests for the five-stage pipeline, on sample tables and injected test cases."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from chartmill.llm.pieces import UnigramModel, decode_documents
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    BLANK_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)


def run_pipeline_on_docs(spark, data_dir, docs_df, trusted=(), items=()):
    """Run the pipeline on documents, trusted IDs and benchmark items, and decode the output."""
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels = {
        "doc_id": trusted,
        "quality": [1] * len(trusted),
        "toxic": [0] * len(trusted),
    }
    labels = {name: pa.array(values, pa.int64()) for name, values in labels.items()}
    benchmark = {
        "item_id": pa.array(range(len(items)), "int64"),
        "text": pa.array(items, "str"),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return decode_documents(
        corpus_pipeline.run(spark, str(data_dir)), UnigramModel.load(spark)
    )


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [(doc_id, generate_text(rng, 200)) for doc_id in range(40)]
    clean_rows += [(40, generate_text(rng, 60_000)), (None, generate_text(rng, 50))]
    benchmark_item = generate_text(rng, 25)
    prefix = f"{generate_text(rng, 99)} ("
    suffix = f") {generate_text(rng, 99)}"
    injected_rows = [
        # Synthetic low-quality documents.
        *(
            (doc_id, generate_text(rng, 200).replace(" ", "### "))
            for doc_id in range(50, 55)
        ),
        *enumerate(BLANK_TEXTS, 55),
        clean_rows[0],
        (60, clean_rows[1][1]),
        (61, apply_random_edits(rng, clean_rows[2][1], 2)),
        (70, prefix + clean_rows[3][1][100:500] + suffix),
        (80, f"{generate_text(rng, 99)} {benchmark_item} {generate_text(rng, 99)}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + injected_rows), "kept digest row data token_ids"
    )
    result_df = run_pipeline_on_docs(
        spark, tmp_path, docs_df, trusted=range(20), items=[benchmark_item]
    )
    assert_same_rows(result_df, [*clean_rows, (70, prefix + suffix)])


def test_handles_empty_input(spark, tmp_path):
    assert run_pipeline_on_docs(spark, tmp_path, documents(spark, [])).collect() == []


def test_filters_deduplicates_and_decontaminates_sample_documents(spark, sample_dir):
    encoded_df = corpus_pipeline.run(spark, sample_dir)
    rows = decode_documents(
        encoded_df, UnigramModel.load(spark), keep=("doc_id", "n_chars")
    ).collect()
    assert (
        0.6 < len(rows) / len(read_stored_rows(sample_dir, "documents", "doc_id")) < 0.9
    )
    assert len({row.text for row in rows}) == len(rows)
    assert all(row.n_chars == len(row.text) for row in rows)
    quality_by_id = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    assert all(quality_by_id.get(row.doc_id, 1) for row in rows)
    benchmark_items = [
        text for (text,) in read_stored_rows(sample_dir, "benchmark", "text")
    ]
    assert not any(item in row.text for row in rows for item in benchmark_items)
