"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm.batches import SLICE_ROWS, Batches, map_batches, map_column, slices
from chartmill.llm.corpus import in_fold, read_documents
from chartmill.llm.vectors import find_run_offsets

UNDETERMINED = "und"
MAX_ORDER = 3
BUCKET_BITS = 17
SMOOTHING = 0.1

# Caps the size of the model matrix (languages x buckets), which is collected and broadcast.
MAX_MODEL_CELLS = 1 << 25

# Knuth's multiplier for 32-bit hashing.
HASH_MULTIPLIER = np.uint32(2654435761)


class SparseCounts(NamedTuple):
    """An n-gram count matrix with one row per text, in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def count_ngrams(texts: pa.Array, bucket_bits: int) -> SparseCounts:
    """Count hashed n-grams in each text after lowercasing and padding both ends with a space."""
    decoded = (
        raw.decode(errors="replace")
        for raw in texts.fill_null("").cast("binary").tolist()
    )
    padded = [f" {text.lower()} " for text in decoded]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_starts = np.arange(len(padded), dtype=np.uint32) << bucket_bits
    rows = np.repeat(row_starts, [len(text) for text in padded])
    hashes = np.ones(len(code_points), np.uint32)
    cells = []
    for end_offset in range(MAX_ORDER):
        hashes = hashes[: len(code_points) - end_offset]
        hashes = (hashes ^ (hashes >> 15) ^ code_points[end_offset:]) * HASH_MULTIPLIER
        within_text = rows[end_offset:] == rows[: len(hashes)]
        cells.append((rows[end_offset:] | (hashes >> (32 - bucket_bits)))[within_text])
    sorted_cells = np.sort(np.concatenate(cells))
    runs = find_run_offsets(sorted_cells)
    unique_cells = sorted_cells[runs[:-1]]
    offsets = np.append(np.searchsorted(unique_cells, row_starts), len(unique_cells))
    return SparseCounts(
        offsets, (unique_cells % (1 << bucket_bits)).astype(np.intp), np.diff(runs)
    )


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model: sorted languages, each with a log prior and a log-probability row."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))
        ngrams = count_ngrams(texts, self.log_probabilities.shape[1].bit_length() - 1)
        products = (
            row[ngrams.buckets] * ngrams.counts for row in self.log_probabilities
        )
        log_joint = np.stack(
            [np.add.reduceat(terms, ngrams.offsets[:-1]) for terms in products], 1
        )
        log_joint += self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(1, keepdims=True)).sum(1)
        predictions = pa.array(self.languages).take(log_joint.argmax(1))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        language = pc.if_else(has_letter, predictions, UNDETERMINED)
        return language, pc.if_else(has_letter, posterior, 0.0)


def train_language_model(
    docs: DataFrame, bucket_bits: int = BUCKET_BITS
) -> LanguageModel:
    """Train a model on all rows with non-null `text` and `lang`, including duplicates.

    Each task pre-aggregates its n-gram counts before the shuffle, so a dominant language does not
    cause skew.
    """
    if SLICE_ROWS << bucket_bits > 1 << 32:
        raise ValueError(f"{bucket_bits} bits are too many for a bucket number")
    labelled = docs.select("lang", "text").dropna()
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    docs_per_language = dict(labelled.groupBy("lang").count().take(max_languages + 1))
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"a model of {bucket_bits}-bit buckets holds at most {max_languages} languages"
        )
    languages = tuple(sorted(docs_per_language))
    shape = (len(languages), 1 << bucket_bits)

    def count_partition_ngrams(batches: Batches) -> Batches:
        totals = np.zeros(shape, np.int64).ravel()
        for batch in slices(batches):
            ngrams = count_ngrams(batch["text"], bucket_bits)
            rows = (
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
                << bucket_bits
            )
            np.add.at(
                totals,
                np.repeat(rows, np.diff(ngrams.offsets)) + ngrams.buckets,
                ngrams.counts,
            )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "n": totals[cells]})

    partial_sums = map_batches(labelled, count_partition_ngrams, "cell long, n long")
    cell_totals = partial_sums.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(shape, SMOOTHING)
    counts.ravel()[cell_totals["cell"].to_numpy()] += cell_totals["n"].to_numpy()
    log_probabilities = np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)
    doc_counts = np.array([docs_per_language[language] for language in languages])
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each row's language, returning the `keep` columns, `lang_pred` and `score`.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    was trained on no rows. Ties are broken alphabetically. Predictions depend only on each row's
    full `text`, so null IDs, duplicate IDs and extra columns have no effect. Empty input returns no
    rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return map_column(
        docs, "text", lambda texts: model_bc.value.classify(texts), schema, keep
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with one of four folds held out, then predict every document's language."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model, keep=("doc_id", "held_out"))
