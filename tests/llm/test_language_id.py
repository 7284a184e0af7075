"""Tests for language identification on held-out texts and against unhashed naive Bayes."""

import math
import random
import zlib
from collections import Counter

import pytest

from chartmill.llm.language_id import (
    BUCKET_BITS,
    SMOOTHING,
    identify_languages,
    predicted_languages,
    train_language_model,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    BLANK_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_stored_rows,
    make_text_df,
    with_conflicting_columns,
)


def train_on_examples(spark, *examples):
    rows = ((None, *example) for example in examples)
    return train_language_model(make_text_df(spark, rows, "doc_id", "lang", "text"))


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_by_id(predicted_languages(spark, sample_dir))
    assert predictions.keys() == labels.keys()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    is_correct = [
        row.lang_pred == labels[doc_id]
        for doc_id, row in predictions.items()
        if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_score_is_posterior_probability(spark):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return [
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        ]

    def compute_joint_score(training_texts, query_text):
        counts = Counter(
            ngram for text in training_texts for ngram in extract_ngrams(text)
        )
        total = counts.total() + SMOOTHING * 2**BUCKET_BITS
        return len(training_texts) * math.prod(
            (counts[ngram] + SMOOTHING) / total for ngram in extract_ngrams(query_text)
        )

    model = train_on_examples(spark, ("x", "Añb ba"), ("x", "ab"), ("y", "ba ñb"))
    row = identify_languages(documents(spark, [(1, "ñba")]), model).first()
    joint_scores = {
        "x": compute_joint_score(["Añb ba", "ab"], "ñba"),
        "y": compute_joint_score(["ba ñb"], "ñba"),
    }
    assert row.lang_pred == max(joint_scores, key=joint_scores.get)
    assert row.score == pytest.approx(
        max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-4
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    greek_syllables = ("κα", "λο", "μη")
    examples = [
        ("la", generate_text(rng, 300)),
        ("el", generate_text(rng, 300, greek_syllables)),
    ]
    model = train_on_examples(spark, *examples, (None, "κα"), ("xx", None))
    mostly_greek = (
        f"{generate_text(rng, 5_000)} {generate_text(rng, 300_000, greek_syllables)}"
    )
    rows = [
        *enumerate([*BLANK_TEXTS, "12 ½ ?!"]),
        (None, "kalo"),
        (9, "ΚΑΛΟ"),
        (9, mostly_greek),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "lang lang_pred score")
    result = identify_languages(docs, model, keep=("doc_id", "score")).collect()
    expected = [
        *((doc_id, "und") for doc_id in range(4)),
        (None, "la"),
        (9, "el"),
        (9, "el"),
    ]
    assert_same_rows([row[:2] for row in result], expected)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in result)


def test_ties_and_empty_tables(spark):
    docs = documents(spark, [(1, "word")])
    tied_model = train_on_examples(spark, ("b", "same"), ("a", "same"))
    assert identify_languages(docs, tied_model).collect() == [(1, "a", 0.5)]
    assert identify_languages(docs, train_on_examples(spark)).collect() == [
        (1, "und", 0.0)
    ]
    assert identify_languages(documents(spark, []), tied_model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="at most 256 languages"):
        train_on_examples(spark, *((str(i), "text") for i in range(300)))
