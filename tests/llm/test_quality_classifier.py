"""Tests for the attention network's gradients, attention weights and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from chartmill.llm.quality_classifier import (
    MAX_PASSAGES,
    PASSAGE_WORDS,
    AttentionNetwork,
    extract_passage_features,
    quality_scores,
    score_quality,
    train_quality_model,
)
from tests.llm.texts import (
    BLANK_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_document(rng, n_passages, ruined=None):
    """Generate a synthetic document, corrupting the passage at index `ruined` if given."""
    passages = [generate_text(rng, PASSAGE_WORDS) for _ in range(n_passages)]
    if ruined is not None:
        passages[ruined] = passages[ruined].replace(" ", "### ")
    return " ".join(passages)


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(1)
    rows = [
        (i, generate_document(rng, 1 + i % 15, None if i % 2 else i % 15 // 2))
        for i in range(240)
    ]
    labels = [(i, i % 2) for i in range(260)] + [(0, 1), (1, None), (None, 0), (3, 7)]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, "x"), (250, None)]), "quality bag"
    )
    return train_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    rows_by_id = collect_by_id(quality_scores(spark, sample_dir))
    assert len(rows_by_id) == len(read_stored_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality")
    for label in (0, 1):
        is_correct = [
            rows_by_id[i].predicted == q
            for i, q in labels
            if q == label and rows_by_id[i].held_out
        ]
        assert sum(is_correct) / len(is_correct) > 0.9


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    untrained_model = AttentionNetwork.untrained(rng)
    base_weights, directions = (
        [rng.normal(0, 0.5, weights.shape) for weights in untrained_model]
        for _ in range(2)
    )
    features = extract_passage_features(
        pa.array([generate_document(random.Random(0), 3, ruined=1), "short", ""])
    )
    labels = np.array([0, 1, 1])

    def compute_loss(layer, step):
        perturbed = [
            weights + step * directions[i] * (i == layer)
            for i, weights in enumerate(base_weights)
        ]
        scores = AttentionNetwork(*perturbed).forward(features).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for layer, gradient in enumerate(
        AttentionNetwork(*base_weights).gradient(features, labels)
    ):
        finite_difference = (
            compute_loss(layer, 1e-6) - compute_loss(layer, -1e-6)
        ) / 2e-6
        assert (gradient * directions[layer]).sum() == pytest.approx(
            finite_difference, rel=1e-4
        )


def test_attention_identifies_corrupted_passage(spark, network):
    rng = random.Random(2)
    rows = [(i, generate_document(rng, 12, ruined=i)) for i in range(12)] + [
        (99, generate_document(rng, 12))
    ]
    scores_by_id = collect_by_id(score_quality(documents(spark, rows), network))
    assert scores_by_id.pop(99).predicted == 1
    assert all(
        (row.predicted, row.top_passage) == (0, i) for i, row in scores_by_id.items()
    )


def test_handles_edge_case_rows(spark, network):
    rng = random.Random(3)
    text_with_corrupted_tail = f"{generate_text(rng, 200_000)} {generate_text(rng, 1_500).replace(' ', '### ')}"
    rows = [*((None, text) for text in BLANK_TEXTS), (1, text_with_corrupted_tail)]
    docs_df = with_conflicting_columns(documents(spark, rows), "score predicted")
    *blank_rows, long_row = score_quality(docs_df, network).orderBy("doc_id").collect()
    assert [row.score for row in blank_rows] == pytest.approx([blank_rows[0].score] * 3)
    assert 0 <= blank_rows[0].score <= 1
    assert (long_row.n_passages, long_row.top_passage) == (
        MAX_PASSAGES,
        MAX_PASSAGES - 1,
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [(1, "some text")])
    untrained_model = train_quality_model(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(docs_df, untrained_model).first()[:3] == (1, 0.5, 1)
    assert score_quality(documents(spark, []), untrained_model).collect() == []
