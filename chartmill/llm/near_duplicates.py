"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Deduplicate documents with identical shingle sets, keeping the smallest ID.
2. Use coarse sketches to prune documents with more unshared cells than the threshold allows.
3. Build fine sketches for the rest and join them on equal cells within each size band. Only each
   document's rarest cells are used (prefix filtering), so boilerplate generates no candidate pairs.
4. Verify each member of the resulting buckets against two pivots, which connects a group of
   near-duplicates in a linear number of comparisons.
5. Compare bucket members that are still in different components by the Hamming distance of their
   sketches, and verify the pairs that are close enough. No edge between components is missed.
"""

from __future__ import annotations

import math
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartmill.llm.batches import SLICE_BYTES, Batches, map_batches, map_column, slices
from chartmill.llm.components import merge_components
from chartmill.llm.corpus import (
    colocate_by_doc_id,
    deduplicate_by_id,
    read_documents,
    materialize,
    with_first_copy,
)
from chartmill.llm.postings import find_repeated_postings
from chartmill.llm.sketches import ShingleSets, SimilarityConfig, Sketches
from chartmill.operators.skew import HotKeys, KeySet, find_hot_keys, salted_join

# Sketch cells per allowed difference, for the prefilter, the join and the Hamming distance check.
COARSE, FINE, DENSE = 1.5, 1024, 12

# Pivot rounds continue while each halves the unresolved pairs and more than this remain per member.
MAX_OPEN_PARTNERS = 16


def _compute_total(rows: DataFrame, value_col: Column | str) -> int:
    return rows.agg(F.sum(value_col)).first()[0] or 0


def _profile_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's `n_shingles` and shingle set `digest` (null for an empty set)."""

    def profile_batch(values: pa.Array) -> list[pa.Array]:
        hashes, offsets = ShingleSets.of_texts(values, similarity.words)
        sets = (hashes[start:end] for start, end in pairwise(offsets.tolist()))
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        return [pa.array(np.diff(offsets)), pa.array(digests, pa.binary())]

    return map_column(
        texts, "text", profile_batch, "n_shingles long, digest binary", ["doc_id"]
    )


def _prefilter_candidates(
    texts: DataFrame, similarity: SimilarityConfig, n_shingles: int
) -> DataFrame:
    """Return the IDs of documents with enough shared cells to possibly have a near-duplicate."""

    def build_postings(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        sets = ShingleSets.of_texts(batch["text"], similarity.words)
        coarse = Sketches.of(sets, similarity, COARSE)
        min_shared_cells = np.bincount(coarse.sketch) - coarse.tolerance
        per_sketch = {
            "doc_id": batch["doc_id"].to_numpy()[coarse.row],
            "band": coarse.band,
        }
        per_cell = {name: values[coarse.sketch] for name, values in per_sketch.items()}
        return per_cell | {
            "key": coarse.keys(),
            "needed": min_shared_cells[coarse.sketch],
        }

    shared_cells = find_repeated_postings(
        texts, build_postings, ["band", "needed"], n_shingles
    )
    shared_counts = shared_cells.groupBy("doc_id", "band", "needed").count()
    return shared_counts.where("count >= needed").select("doc_id")


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_shingles(values: pa.Array) -> list[pa.Array]:
        return [ShingleSets.of_texts(values, similarity.words).to_arrow()]

    return map_column(
        texts, "text", compute_shingles, "shingles array<long>", ["doc_id"]
    )


def _assign_buckets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each document a `bucket` for every cell that may be the rarest it shares with a match.

    Cells that occur in the same documents form one bucket. If a bucket is the rarest that two
    documents share, each of their rarer odd-parity cells adds a shingle to their symmetric
    difference. `slack` is the difference budget for a document's size minus the cost of those
    cells, so the slack of a matching pair must sum to at least 0.
    """

    def build_postings(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        fine = Sketches.of(ShingleSets.from_arrow(batch["shingles"]), similarity, FINE)
        per_sketch = {
            "doc_id": batch["doc_id"].to_numpy()[fine.row],
            "band": fine.band,
            "size": fine.size,
            "n_odd": np.bincount(fine.sketch, fine.parities()).astype(np.int32),
        }
        per_cell = {name: values[fine.sketch] for name, values in per_sketch.items()}
        return per_cell | {"key": fine.keys(), "odd": fine.parities()}

    n_expected = 1.5 * _compute_total(sets, F.size("shingles"))
    cells = find_repeated_postings(
        sets, build_postings, ["band", "size", "n_odd", "odd"], n_expected
    )
    buckets = cells.groupBy("doc_id", "band", "size", "n_odd", "copies", "holders").agg(
        F.sum("odd").alias("odd")
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("copies"), "holders"
    )
    n_rarer_odd = F.col("n_odd") - F.sum("odd").over(frequency_window)
    size = F.col("size").cast("long")
    percent = similarity.percent
    members = buckets.withColumn("rarer", n_rarer_odd)
    return members.where(percent * F.col("rarer") <= (100 - percent) * size).select(
        F.xxhash64("band", "holders").alias("bucket"),
        "doc_id",
        "band",
        size.alias("size"),
        ((100 - percent) * size - (100 + percent) * F.col("rarer")).alias("slack"),
    )


def _find_candidate_pairs(
    members: DataFrame, partners: DataFrame, similarity: SimilarityConfig, hot: HotKeys
) -> DataFrame:
    """Pair members with each possibly similar `partner` in their bucket from another component."""
    sizes = F.col("size"), F.col("partner.size")
    return salted_join(members, partners, ["bucket"], hot=hot).where(
        (F.col("component") != F.col("partner.component"))
        & (F.col("slack") + F.col("partner.slack") >= 0)
        & (100 * F.least(*sizes) >= similarity.percent * F.greatest(*sizes))
    )


def _select_pivots(rows: DataFrame, by: list[str], seed: int) -> DataFrame:
    """Select up to two pivots per group: the `partner` with the most slack and a random one."""
    pivot_exprs = F.max("partner"), F.min_by(
        "partner", F.xxhash64("partner.doc_id", F.lit(seed))
    )
    pivots = rows.groupBy(by).agg(F.array_distinct(F.array(*pivot_exprs)).alias("both"))
    return pivots.select(*by, F.explode("both").alias("partner"))


def _select_minority_members(members: DataFrame, *details: str) -> DataFrame:
    partner = F.struct("slack", "doc_id", "size", "component", *details)
    return members.where("stray").select("bucket", partner.alias("partner"))


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return component edges (`a`, `b`) for pairs whose shingle sets meet the Jaccard threshold."""
    endpoints = [
        F.struct(f"{prefix}doc_id", f"{prefix}component") for prefix in ("", "partner.")
    ]
    ordered = pairs.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    pairs = materialize(
        ordered.select("low.*", "high.*").toDF("low", "a", "high", "b").distinct()
    )
    hot_keys = find_hot_keys(
        pairs.select(F.explode(F.array("low", "high")).alias("doc_id")), "doc_id"
    )
    joined = pairs
    for side in ("high", "low"):
        side_sets = KeySet(pairs.select(side)).thin_out(
            sets.toDF(side, f"{side}_set"), side
        )
        joined = salted_join(joined, side_sets, [side], hot=hot_keys)
    intersection_size = F.size(F.array_intersect("low_set", "high_set")).cast("long")
    total_size = F.size("low_set").cast("long") + F.size("high_set")
    is_similar = (
        100 + similarity.percent
    ) * intersection_size >= similarity.percent * total_size
    return materialize(joined.where(is_similar).select("a", "b"))


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    `stray` marks members outside their bucket's largest component.
    """
    members = members.select("bucket", "doc_id", "band", "size", "slack")
    labelled = members.join(components, "doc_id")
    component_counts = labelled.groupBy("bucket", "component").count()
    buckets = component_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("n_strays"),
    )
    unresolved = salted_join(
        labelled, buckets.where("n_strays > 0"), ["bucket"], hot=hot
    )
    return unresolved.withColumn("stray", F.col("component") != F.col("largest"))


def _find_pairs_by_hamming_distance(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, hot: HotKeys
) -> DataFrame:
    """Return unresolved (member, minority member) pairs within the sketch Hamming distance limit."""

    def build_sketches(batches: Batches) -> Batches:
        for batch in slices(batches, SLICE_BYTES // 8):
            dense = Sketches.of(
                ShingleSets.from_arrow(batch["shingles"]), similarity, DENSE
            )
            ids = batch["doc_id"].take(dense.row)
            bands = dense.band.astype(np.int32)
            yield pa.record_batch(
                {"doc_id": ids, "band": bands, "bits": dense.parity_bits()}
            )

    member_sets = KeySet(members.select("doc_id")).thin_out(sets, "doc_id")
    sketches = map_batches(
        member_sets, build_sketches, "doc_id long, band int, bits array<long>"
    )
    members = members.join(sketches, ["doc_id", "band"])
    pairs = _find_candidate_pairs(
        members, _select_minority_members(members, "bits"), similarity, hot
    )
    diff_counts = F.zip_with(
        "bits", "partner.bits", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    distance = F.aggregate(diff_counts, F.lit(0).cast("long"), lambda acc, n: acc + n)
    diff_budget = (100 - similarity.percent) * (F.col("size") + F.col("partner.size"))
    return pairs.where((100 + similarity.percent) * distance <= diff_budget)


def _find_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Label each `doc_id` with its connected `component`, identified by an arbitrary member ID."""
    members = materialize(_assign_buckets(sets, similarity))
    hot_keys = find_hot_keys(members, "bucket")
    buckets = members.groupBy("bucket").agg(
        F.max("slack").alias("most"), F.count("*").alias("n")
    )
    members = salted_join(members, buckets.where("n > 1"), ["bucket"], hot=hot_keys)
    members = materialize(members.where("slack + most >= 0"))
    members = members.withColumns({"component": F.col("doc_id"), "stray": F.lit(True)})
    components = sets.selectExpr("doc_id", "doc_id AS component")
    n_unresolved = math.inf
    for seed in count():
        candidates = _find_candidate_pairs(
            members,
            _select_pivots(_select_minority_members(members), ["bucket"], seed),
            similarity,
            hot_keys,
        )
        edges = _verify(
            _select_pivots(candidates, ["doc_id", "component"], seed), sets, similarity
        )
        if not edges.count():
            break
        components = merge_components(components, edges)
        members = materialize(_find_unresolved_buckets(members, components, hot_keys))
        n_unresolved, n_previous = _compute_total(members, "n_strays"), n_unresolved
        if not n_unresolved:
            return components
        if (
            2 * n_unresolved > n_previous
            or n_unresolved <= MAX_OPEN_PARTNERS * members.count()
        ):
            break
    edges = _verify(
        _find_pairs_by_hamming_distance(members, sets, similarity, hot_keys),
        sets,
        similarity,
    )
    return merge_components(components, edges) if edges.count() else components


def _build_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = materialize(
        with_first_copy(materialize(_profile_shingle_sets(texts, similarity))).drop(
            "digest"
        )
    )
    duplicate_ids = KeySet(profiles.where("doc_id > first_copy").select("doc_id"))
    unique_texts = duplicate_ids.outside(texts, "doc_id")
    candidate_ids = KeySet(
        materialize(
            _prefilter_candidates(
                unique_texts, similarity, _compute_total(profiles, "n_shingles")
            )
        )
    )
    sets = materialize(
        _build_shingle_sets(candidate_ids.inside(texts, "doc_id"), similarity)
    )
    components = _find_components(sets, similarity).toDF("same_set_as", "component")
    min_ids = components.groupBy("component").agg(
        F.min("same_set_as").alias("smallest")
    )
    components = salted_join(components, min_ids, ["component"])
    profiles = profiles.withColumn("same_set_as", F.coalesce("first_copy", "doc_id"))
    component_id = F.coalesce("smallest", "same_set_as").alias("component_id")
    joined = salted_join(profiles, components, ["same_set_as"], "left")
    return joined.select("doc_id", "n_shingles", component_id, "same_set_as")


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each integer `doc_id` with its `n_shingles` and near-duplicate component.

    `component_id` is the smallest ID in the connected component, and `same_set_as` is the smallest
    ID with an identical shingle set. Words are split on ASCII whitespace, shingles of the full
    `text` are compared by 64-bit hash, and the similarity threshold is inclusive. Texts that are
    null or contain no words never match. Rows with a null ID are dropped, and duplicate IDs keep
    the row with the greatest text. Extra columns are ignored, and empty input returns no rows.
    """
    return _build_duplicate_groups(
        colocate_by_doc_id(deduplicate_by_id(docs.select("doc_id", "text"))), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest ID in each component, plus all rows with a null ID."""
    keyed_docs = colocate_by_doc_id(deduplicate_by_id(docs))
    duplicate_ids = (
        _build_duplicate_groups(keyed_docs, similarity)
        .where("doc_id > component_id")
        .select("doc_id")
    )
    return (
        KeySet(materialize(duplicate_ids))
        .outside(keyed_docs, "doc_id")
        .union(docs.where("doc_id IS NULL"))
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to its group of exact and near-duplicates."""
    return group_near_duplicates(read_documents(spark, data_dir))
