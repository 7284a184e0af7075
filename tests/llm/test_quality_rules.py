"""Tests for quality metrics and the likelihood ratio against a pure Python reference."""

import math
import random
import re
from collections import Counter

import pytest

from chartmill.llm.quality_rules import (
    PSEUDO_COUNT,
    LikelihoodRatio,
    drop_low_quality,
    evaluate_quality,
    quality_verdicts,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    BLANK_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
NEUTRAL_LIKELIHOOD_RATIO = LikelihoodRatio()


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_evaluates_sample_documents_without_python_udfs(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    verdicts = collect_by_id(result_df)
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert {i: row[1:7] for i, row in verdicts.items()} == {
        i: compute_expected_counts(text) for i, text in rows
    }
    for doc_id, quality in read_stored_rows(sample_dir, "labels", "doc_id", "quality"):
        assert verdicts[doc_id].kept == (
            quality == 1 and not verdicts[doc_id].base_failed
        )


def test_handles_edge_case_rows(spark):
    filler = " ".join(map(str, range(40)))
    texts = [
        *BLANK_TEXTS,
        "a " * 6,
        "x\n\nx\nx\r\n \n \nx",
        "😀\xa0é\x0b<#|>\0",
        "1 2 3 4 5 6 7 8 9",
    ]
    texts += [f"a b c d e {filler} a b c d e", f"a b c d e {filler[2:]} a b c d e"]
    texts += [generate_text(random.Random(1), 100_000), "again " * 100_000]
    rows = [*enumerate(texts), (None, filler), (None, filler), (0, filler)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), f"{COUNT_COLUMNS} kept log_ratio"
    )
    expected = [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows]
    assert_same_rows(
        evaluate_quality(docs_df, NEUTRAL_LIKELIHOOD_RATIO).select(
            "doc_id", *COUNT_COLUMNS.split()
        ),
        expected,
    )
    filtered_df = drop_low_quality(docs_df, NEUTRAL_LIKELIHOOD_RATIO, min_log_ratio=0)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id"), [row[:1] for row in expected if not row[-1]]
    )


def test_score_is_mean_log_ratio_of_smoothed_multinomials(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    def compute_capped_counts(corpus):
        groups = [
            [extract_ngrams(text) for text in corpus if group_by_text[text] == group]
            for group in range(3)
        ]
        counts = Counter()
        for ngram in {ngram for text in corpus for ngram in extract_ngrams(text)}:
            group_freqs = [
                [doc.count(ngram) for doc in group if ngram in doc] for group in groups
            ]
            support_fn = sum if isinstance(ngram, tuple) else len
            cap = sorted(map(support_fn, group_freqs))[1] + 1
            counts[ngram] = sum(
                sum(freqs) * cap / max(cap, support_fn(freqs)) for freqs in group_freqs
            )
        return counts

    # Every third text is a synthetic low-quality example.
    rng = random.Random(2)
    tokens = ["The", "the", "cat", "sat", "on", "a", "mat", "rug", "."]
    texts = [
        (" " if i % 3 else "### ").join(rng.choices(tokens, k=3)) for i in range(300)
    ]
    target_texts, raw_texts = texts[1::3], texts
    hashed_df = documents(spark, enumerate([*tokens, "###", ".###"])).selectExpr(
        "text", "hash(text) & 65535"
    )
    buckets = dict(hashed_df.collect())
    group_by_text = {
        text: min(buckets[ngram] for ngram in extract_ngrams(text) if ngram in buckets)
        % 3
        for text in texts
    }
    model = LikelihoodRatio.fit(
        *(documents(spark, enumerate(corpus)) for corpus in (target_texts, raw_texts))
    )
    target_counts = compute_capped_counts(target_texts)
    raw_counts = compute_capped_counts(raw_texts)
    smoothing = PSEUDO_COUNT / target_counts.total()
    for row in evaluate_quality(documents(spark, enumerate(texts)), model).collect():
        log_ratios = [
            math.log(target_counts[ngram] / target_counts.total() + smoothing)
            - math.log(raw_counts[ngram] / raw_counts.total() + smoothing)
            for ngram in extract_ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-3
        )


@pytest.mark.parametrize("n_junk", [1, 20])
def test_drops_low_quality_text_and_keeps_untrusted_duplicates_of_clean_text(
    spark, n_junk
):
    rng = random.Random(3)
    clean_texts = [generate_text(rng, 200) for _ in range(200)]
    base_text = generate_text(rng, 200)
    near_duplicates = [apply_random_edits(rng, base_text, i % 2) for i in range(200)]
    # Synthetic low-quality documents.
    low_quality_texts = [
        generate_text(rng, 200).replace(" ", " | ") for _ in range(n_junk)
    ]
    docs_df = documents(
        spark, enumerate(clean_texts + near_duplicates + low_quality_texts)
    )
    filtered_df = drop_low_quality(
        docs_df, LikelihoodRatio.fit(docs_df.where("doc_id < 80"), docs_df)
    )
    assert_same_rows(filtered_df, enumerate(clean_texts + near_duplicates))


def test_empty_input_produces_zero_weights(spark):
    empty_df = documents(spark, [])
    non_empty_df = documents(spark, [(1, "some words")])
    for target_df, raw_df in (
        (empty_df, non_empty_df),
        (non_empty_df, empty_df),
        (empty_df, empty_df),
    ):
        assert not any(LikelihoodRatio.fit(target_df, raw_df).weights)
    assert evaluate_quality(empty_df, NEUTRAL_LIKELIHOOD_RATIO).collect() == []
