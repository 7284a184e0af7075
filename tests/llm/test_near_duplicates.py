"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartmill.llm import components, near_duplicates
from chartmill.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_components,
)
from chartmill.llm.sketches import ShingleSets, SimilarityConfig, Sketches
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    BLANK_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingles_of(text, width=5):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows, similarity=SimilarityConfig()):
    shingle_sets = {
        doc_id: shingles_of(text, similarity.words) for doc_id, text in rows
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    for (a, b), overlap in overlaps.items():
        if 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    ]


def shuffle_into_rows(rng, texts):
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


def make_near_threshold_rows(seed):
    """Generate clusters, edit chains and texts sharing a passage, with many near-threshold pairs."""
    rng = random.Random(seed)
    texts = list(BLANK_TEXTS * 2)
    for length in (3, 7, 8, 12, 40, 120, 250, 270, 330, 520):
        base = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 25))
            for _ in range(9)
        ]
        texts += [base.upper(), f"{base} {generate_text(rng, (length - 4) // 3)}"]
    chain_text, passage = generate_text(rng, 90), generate_text(rng, 60)
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(25)]
    texts += [f"{generate_text(rng, rng.randint(6, 25))}\n{passage}" for _ in range(40)]
    return shuffle_into_rows(rng, texts)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abABÉé \n\t\0\xa0", max_size=60), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashes_match_iff_shingles_match(texts, width):
    hashed_sets = [
        set(hashes)
        for hashes in ShingleSets.of_texts(pa.array(texts, "str"), width)
        .to_arrow()
        .tolist()
    ]
    shingle_sets = [shingles_of(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@pytest.mark.parametrize("resolution", [0.5, 1.5, 96])
def test_sketch_distance_is_lower_bound_and_similar_sets_share_a_bucket(resolution):
    texts = [text for _, text in make_near_threshold_rows(1)]
    shingle_sets = list(map(shingles_of, texts))
    sketches = Sketches.of(
        ShingleSets.of_texts(pa.array(texts), 5), SimilarityConfig(), resolution
    )
    keys = sketches.keys()
    bits = sketches.parity_bits().to_numpy(zero_copy_only=False)
    bucket_keys = [
        set(keys[sketches.row[sketches.sketch] == row]) for row in range(len(texts))
    ]
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 4 * len(shingle_sets[a] & shingle_sets[b]) >= 3 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            assert bucket_keys[a] & bucket_keys[b]
    for a, b in combinations(range(len(bits)), 2):
        if sketches.band[a] == sketches.band[b]:
            hamming_distance = np.bitwise_count(
                (bits[a] ^ bits[b]).view(np.uint64)
            ).sum()
            assert hamming_distance <= len(
                shingle_sets[sketches.row[a]] ^ shingle_sets[sketches.row[b]]
            )


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = brute_force_components(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        near_duplicate_components(spark, sample_dir).select(*COLUMNS), expected
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(percent=50, words=3)], ids=str
)
def test_near_threshold_pairs_with_hot_keys(spark, as_if_huge, similarity):
    rows = make_near_threshold_rows(similarity.percent)
    clusters = group_near_duplicates(documents(spark, rows), similarity)
    assert_same_rows(
        clusters.select(*COLUMNS), brute_force_components(rows, similarity)
    )


def test_comparison_count_is_linear_in_cluster_size(spark, monkeypatch):
    rng = random.Random(3)
    original_verify = near_duplicates._verify
    comparison_counts = []
    base = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    texts = [apply_random_edits(rng, base, 1) for _ in range(400)]
    texts += [
        f"{generate_text(rng, rng.randint(20, 40))} {passage}" for _ in range(400)
    ]
    # These are the longest texts in each of the cluster's buckets, but match none of its members.
    texts += [f"{base} {passage}", f"{passage} {base}"]
    rows = shuffle_into_rows(rng, texts)

    def count_and_verify(pairs, *args):
        comparison_counts.append(
            pairs.select("doc_id", F.col("partner.doc_id").alias("b"))
            .distinct()
            .count()
        )
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verify", count_and_verify)
    assert_same_rows(
        group_near_duplicates(documents(spark, rows)).select(*COLUMNS),
        brute_force_components(rows),
    )
    assert sum(comparison_counts) < 8 * len(rows)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(4), 150_000)
    rows = [
        (1, "a b c d e f g"),
        (2, "A\tB c d e f g h"),
        (3, "a b c d e f"),
        (4, "é"),
        (5, "É"),
    ]
    rows += [(6, long_text), (7, f"{long_text} more"), *enumerate(BLANK_TEXTS * 2, 8)]
    edge_case_rows = [
        (None, "é"),
        (None, "é"),
        (1, "a b c d e f g"),
        (4, None),
        (4, "a b c d e f"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + edge_case_rows),
        "digest first_copy component_id count _row",
    )
    clusters = group_near_duplicates(docs).select(*COLUMNS).collect()
    assert_same_rows(clusters, brute_force_components(rows))
    assert (2, 4, 1) in clusters
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [r for r in rows + edge_case_rows[:2] if r[0] not in (2, 7)],
    )


def test_empty_input_and_invalid_config(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


@pytest.mark.parametrize("leftover", [0, 40, 100_000])
def test_long_chain_merges_into_one_component(spark, monkeypatch, leftover):
    monkeypatch.setattr(components, "MAX_LEFTOVER_LINKS", leftover)
    num_vertices = 12 + 5 * min(leftover, 400)
    vertices = spark.range(num_vertices).selectExpr("id AS doc_id", "id AS component")
    edges = spark.range(num_vertices - 3).selectExpr("id AS a", "id + 2 AS b")
    merged = components.merge_components(vertices, edges).groupBy("component")
    expected = [(list(range(start, num_vertices - 1, 2)),) for start in (0, 1)] + [
        ([num_vertices - 1],)
    ]
    assert_same_rows(
        merged.agg(F.sort_array(F.collect_list("doc_id"))).drop("component"), expected
    )
