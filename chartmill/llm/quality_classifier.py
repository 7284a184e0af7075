"""A quality classifier that learns which passages matter from document-level labels.

A document is a bag of passages. Each passage is encoded, the encodings are pooled with gated
attention, and the result is scored (Ilse et al. 2018, "Attention-based Deep Multiple Instance
Learning"). A single low-quality passage can therefore outweigh any amount of normal text.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm.batches import flatten_to_bytes, map_column
from chartmill.llm.corpus import in_fold, deduplicate_by_id, read_documents, read_table
from chartmill.llm.vectors import (
    Words,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

PASSAGE_WORDS = 48
# Texts that would exceed this limit are split into longer passages to keep the bag size bounded.
MAX_PASSAGES = 128

# A bag is at most 28 KB, so the training sample is at most 224 MB, and typically a tenth of that.
MAX_TRAINING_DOCUMENTS = 8_000
ENCODING_SIZE, ATTENTION_SIZE = 32, 16
STEPS = 800
BAGS_PER_STEP = 96
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3

# Byte classes whose frequencies are used as passage features. All other bytes share an extra class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
)
BYTE_CLASSES += tuple(string.punctuation)
BYTE_TO_CLASS = np.array(
    [
        sum(n for n, chars in enumerate(BYTE_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)
WORD_LENGTHS = 12
REPEAT_WIDTHS = (1, 2, 5)
N_FEATURES = len(BYTE_CLASSES) + 1 + WORD_LENGTHS + len(REPEAT_WIDTHS) + 2


class PassageBags(NamedTuple):
    """A feature matrix with one row per passage, and the offsets of the document boundaries."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> PassageBags:
        sizes = np.diff(self.offsets)[indices]
        return PassageBags(
            self.features[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )


def _compute_sqrt_frequencies(
    class_ids: np.ndarray, n_classes: int, offsets: np.ndarray
) -> np.ndarray:
    """Return the square root of each class's relative frequency in each passage."""
    sizes = np.diff(offsets)
    counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_classes + class_ids,
        minlength=len(sizes) * n_classes,
    )
    return np.sqrt(counts.reshape(-1, n_classes) / np.maximum(sizes, 1)[:, None])


def _is_repeated(words: Words, width: int) -> np.ndarray:
    """Flag each word position whose window also occurs elsewhere in the same text."""
    keys = words.window_hashes(width) ^ mix64(offsets_to_segment_ids(words.offsets))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = np.zeros(len(keys), np.int64)
    repeated[order[duplicates]] = repeated[order[duplicates + 1]] = 1
    return repeated


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Split each text into equal-length passages and compute their features.

    A text with no words yields a single all-zero passage.
    """
    data, offsets = flatten_to_bytes(texts)
    words = Words.of(data, offsets)
    n_words = np.diff(words.offsets)
    n_passages = np.clip(-(-n_words // PASSAGE_WORDS), 1, MAX_PASSAGES)
    bag_offsets = lengths_to_offsets(n_passages)
    bag_ids = offsets_to_segment_ids(bag_offsets)
    first_words = (
        words.offsets[bag_ids]
        + concat_ranges(0, n_passages) * n_words[bag_ids] // n_passages[bag_ids]
    )
    word_bounds = np.append(first_words, len(words.starts))
    byte_bounds = np.append(words.starts, len(data))[word_bounds]
    byte_bounds[bag_offsets] = offsets
    features = np.column_stack(
        [
            _compute_sqrt_frequencies(
                BYTE_TO_CLASS[data], len(BYTE_CLASSES) + 1, byte_bounds
            ),
            _compute_sqrt_frequencies(
                np.minimum(words.lengths, WORD_LENGTHS) - 1, WORD_LENGTHS, word_bounds
            ),
            *(
                _compute_sqrt_frequencies(_is_repeated(words, width), 2, word_bounds)[
                    :, 1
                ]
                for width in REPEAT_WIDTHS
            ),
            np.log1p(np.diff(word_bounds)) / np.log(PASSAGE_WORDS),
            np.log(n_passages[bag_ids]) / np.log(MAX_PASSAGES),
        ]
    )
    return PassageBags(
        (features * (n_words[bag_ids] > 0)[:, None]).astype(np.float32), bag_offsets
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Activations(NamedTuple):
    """Forward pass outputs. `pooled` and `scores` are per document; the rest are per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """The weights of the passage encoder, gated attention and output layers."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> AttentionNetwork:
        """Return a randomly initialised network that scores every document 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            encoder=init_weights(N_FEATURES, ENCODING_SIZE),
            encoder_bias=np.zeros(ENCODING_SIZE),
            content=init_weights(ENCODING_SIZE, ATTENTION_SIZE),
            gate=init_weights(ENCODING_SIZE, ATTENTION_SIZE),
            attention=init_weights(ATTENTION_SIZE),
            output=np.zeros(ENCODING_SIZE),
            output_bias=np.zeros(1),
        )

    def forward(self, bags: PassageBags) -> Activations:
        bag_starts = bags.offsets[:-1]
        bag_ids = offsets_to_segment_ids(bags.offsets)
        encoded = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encoded, content, gate, attention, pooled, scores)

    def gradient(self, bags: PassageBags, labels: np.ndarray) -> AttentionNetwork:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        activations = self.forward(bags)
        bag_ids = offsets_to_segment_ids(bags.offsets)
        errors = (activations.scores - labels) / len(labels)
        weighted_errors = (errors[bag_ids] * activations.attention)[:, None]
        grad_logits = (
            weighted_errors
            * ((activations.encoded - activations.pooled[bag_ids]) @ self.output)[
                :, None
            ]
        )
        grad_content = (
            grad_logits
            * self.attention
            * activations.gate
            * (1 - activations.content**2)
        )
        grad_gate = (
            grad_logits
            * self.attention
            * activations.content
            * activations.gate
            * (1 - activations.gate)
        )
        grad_encoding = (
            weighted_errors * self.output
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_encoding *= 1 - activations.encoded**2
        return AttentionNetwork(
            encoder=bags.features.T @ grad_encoding,
            encoder_bias=grad_encoding.sum(0),
            content=activations.encoded.T @ grad_content,
            gate=activations.encoded.T @ grad_gate,
            attention=(grad_logits * activations.content * activations.gate).sum(0),
            output=errors @ activations.pooled,
            output_bias=errors.sum(keepdims=True),
        )


def fit_network(
    bags: PassageBags, labels: np.ndarray, seed: int = 0
) -> AttentionNetwork:
    """Train with Adam on standardised features, then fold the scaling into the encoder weights."""
    rng = np.random.default_rng(seed)
    network = AttentionNetwork.untrained(rng)
    if not len(labels):
        return network
    mean = bags.features.mean(0)
    std = bags.features.std(0) + 0.05
    standardised = PassageBags((bags.features - mean) / std, bags.offsets)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BAGS_PER_STEP)
        grads = network.gradient(
            standardised.take(batch_indices), labels[batch_indices]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad += WEIGHT_DECAY * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    encoder = network.encoder / std[:, None]
    return network._replace(
        encoder=encoder, encoder_bias=network.encoder_bias - mean @ encoder
    )


def _extract_packed_features(texts: pa.Array) -> list[pa.Array]:
    bags = extract_passage_features(texts)
    return [
        pa.array([bag.tobytes() for bag in np.split(bags.features, bags.offsets[1:-1])])
    ]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> AttentionNetwork:
    """Train a binary `quality` classifier on at most `max_documents` labelled documents.

    The ids with the lowest hashes are sampled. Labels other than 0 or 1, including nulls, are
    ignored, and an id with multiple labels uses the lowest. With no labelled documents, the model
    scores everything 0.5.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("quality").alias("quality"))
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    labelled_docs = deduplicate_by_id(docs.select("doc_id", "text")).join(
        F.broadcast(sample), "doc_id"
    )
    training_data = map_column(
        labelled_docs,
        "text",
        _extract_packed_features,
        "bag binary",
        ("doc_id", "quality"),
    )
    table = training_data.toArrow().sort_by("doc_id")
    data, offsets = flatten_to_bytes(table["bag"].combine_chunks())
    features = data.view(np.float32).reshape(-1, N_FEATURES)
    bags = PassageBags(features, offsets // (N_FEATURES * features.itemsize))
    return fit_network(bags, table["quality"].to_numpy())


def score_quality(
    docs: DataFrame, network: AttentionNetwork, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns, the `score` of its full `text` and the `predicted` label.

    A score of exactly 0.5 predicts 1. `top_passage` is the zero-based index, out of `n_passages`,
    of the passage with the highest attention (the first on ties), and `top_attention` is its
    weight. Null and blank texts are treated as one empty passage. Scores depend only on the text,
    so null or duplicate ids and extra columns have no effect. Empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        bags = extract_passage_features(texts)
        activations = network.forward(bags)
        bag_starts = bags.offsets[:-1]
        top_passages = np.lexsort(
            (-activations.attention, offsets_to_segment_ids(bags.offsets))
        )[bag_starts]
        int_columns = (
            activations.scores >= 0.5,
            np.diff(bags.offsets),
            top_passages - bag_starts,
        )
        results = (
            activations.scores,
            *(v.astype(np.int32) for v in int_columns),
            activations.attention[top_passages],
        )
        return list(map(pa.array, results))

    schema = "score double, predicted int, n_passages int, top_passage int, top_attention double"
    return map_column(docs, "text", score_batch, schema, keep)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the held-out third."""
    held_out = in_fold(1, 3)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    network = train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(docs, network, keep=("doc_id", "held_out"))
