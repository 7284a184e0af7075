"""SentencePiece encoding and decoding with a unigram model (Kudo 2018, "Subword Regularization").

Each text is segmented into the pieces that maximise the total log score. For each slice of rows, a
task deduplicates the words, finds all matching pieces with a double-array trie, and runs a
vectorised Viterbi search over those words. Texts are not normalised, so decoding is lossless.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from chartmill.llm.batches import flatten_to_bytes, map_column
from chartmill.llm.corpus import read_documents
from chartmill.llm.trie import STOP_SYMBOL, DoubleArrayTrie
from chartmill.llm.vectors import lengths_to_offsets, concat_ranges, find_run_offsets
from chartmill.sources.files import HadoopFileSystem

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]
# A character encoded with byte fallback scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0
MODEL_FILE = "piece_bpe_32k.model"

# Larger slices deduplicate better, since each distinct word is searched only once per slice.
ENCODE_SLICE_BYTES = 1 << 20


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class UnigramModel:
    """A unigram vocabulary: a trie of pieces, with their scores and surface bytes indexed by ID."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[str | None], scores: Sequence[float]) -> UnigramModel:
        """Build a model from pieces and log scores in ID order.

        A piece of None marks a control token with no text.
        """
        ids = {piece: piece_id for piece_id, piece in enumerate(pieces) if piece}
        if not ids.keys() >= set(BYTE_PIECES):
            raise ValueError("the vocabulary lacks the 256 byte pieces")
        byte_ids = np.array([ids.pop(piece) for piece in BYTE_PIECES], np.int32)
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in ids):
            raise ValueError("the vocabulary has pieces that span several words")
        vocab = {
            piece.replace(SPACE_MARKER, " ").encode(): piece_id
            for piece, piece_id in ids.items()
        }
        surfaces = {piece_id: surface for surface, piece_id in vocab.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        scores = np.array(scores, np.float64)
        # Penalise each character once, on its first byte; 0x80-0xBF are UTF-8 continuation bytes.
        scores[byte_ids] = scores[list(ids.values())].min(initial=0) - FALLBACK_PENALTY
        scores[byte_ids[0x80:0xC0]] = 0
        surface_array = pa.array(
            [surfaces.get(i, b"") for i in range(len(pieces))], pa.binary()
        )
        return cls(DoubleArrayTrie.of(vocab), scores, surface_array, byte_ids)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> UnigramModel:
        """Load a SentencePiece model file, by default `MODEL_FILE` in `$TOKENIZER_DIR`.

        BPE models store integer ranks as scores. These are converted to log-probabilities using
        Zipf's law.
        """
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{MODEL_FILE}"
        )
        sp = SentencePieceProcessor(
            model_proto=HadoopFileSystem(spark).read_bytes(path)
        )
        ids = list(range(sp.vocab_size()))
        is_special = np.any(
            [sp.is_control(ids), sp.is_unknown(ids), sp.is_unused(ids)], 0
        )
        scores = np.array(sp.get_score(ids))
        if np.all(scores == np.round(scores)):
            is_ranked = ~is_special & ~np.array(sp.is_byte(ids))
            frequencies = 1 / np.arange(1, is_ranked.sum() + 1)
            scores[is_ranked] = np.log(frequencies / frequencies.sum())
        pieces = [
            None if skip else piece
            for piece, skip in zip(sp.id_to_piece(ids), is_special)
        ]
        return cls.of(pieces, scores)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as piece IDs, prepending a space to each non-empty text."""
        data, offsets = flatten_to_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], 0x20)
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, boundaries).dictionary_encode()
        ids_by_word = self._best_paths(*flatten_to_bytes(words.dictionary)).take(
            words.indices
        )
        text_offsets = ids_by_word.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(
            text_offsets, ids_by_word.values, mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ID lists to text, stripping one leading space. Invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.surfaces))
        )
        data, offsets = flatten_to_bytes(
            self.surfaces.take(pc.if_else(in_vocab, flat_ids, None))
        )
        joined = _to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        texts = [
            raw.removeprefix(b" ").decode(errors="replace") for raw in joined.tolist()
        ]
        return pc.if_else(ids.is_null(), None, pa.array(texts, pa.string()))

    def _lattice(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and ID of every matching piece, shortest first.

        Symbols with no piece of their own fall back to a byte piece. The byte piece assigned to
        `STOP_SYMBOL` is dropped later.
        """
        (_, match_starts, match_ids), *longer_matches = self.trie.matches(symbols)
        symbol_ids = self.byte_ids[symbols % STOP_SYMBOL]
        symbol_ids[match_starts] = match_ids
        lengths, starts, ids = zip(
            (1, np.arange(len(symbols)), symbol_ids), *longer_matches
        )
        ends = [positions + length for positions, length in zip(starts, lengths)]
        return np.concatenate(starts), np.concatenate(ends), np.concatenate(ids)

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the Viterbi path of each word, breaking ties by the longest final piece."""
        symbols = np.insert(data.astype(np.uint16), offsets, STOP_SYMBOL)
        starts, ends, ids = self._lattice(symbols)

        # Positions that no piece spans lie on every path, so the segments between them are
        # independent and can be searched together: step n resolves position n of every segment.
        max_end = np.zeros(len(symbols) + 1, np.intp)
        np.maximum.at(max_end, starts + 1, ends)
        boundaries = np.flatnonzero(
            np.maximum.accumulate(max_end) == np.arange(len(max_end))
        )
        depth = concat_ranges(0, np.diff(boundaries))
        depth = depth.astype(np.min_scalar_type(depth.max()))
        steps = depth[ends - 1]
        order = np.argsort(steps, kind="stable")

        best_scores = np.full(len(max_end), -np.inf)
        backpointers = np.zeros(len(max_end), np.intp)
        for low, high in pairwise(find_run_offsets(steps[order])):
            pieces = order[low:high]
            sources, targets = starts[pieces], ends[pieces]
            totals = (
                np.where(depth[sources], best_scores[sources], 0)
                + self.scores[ids[pieces]]
            )
            np.maximum.at(best_scores, targets, totals)
            np.maximum.at(
                backpointers, targets, pieces * (totals == best_scores[targets])
            )

        path_ids = np.full(len(symbols), -1, np.int32)
        positions = boundaries[1:]
        while len(positions):
            pieces = backpointers[positions]
            positions = starts[pieces]
            path_ids[positions] = ids[pieces]
            positions = positions[depth[positions] > 0]
        piece_starts = np.flatnonzero((path_ids >= 0) & (symbols != STOP_SYMBOL))
        word_offsets = np.searchsorted(piece_starts, offsets + np.arange(len(offsets)))
        return pa.ListArray.from_arrays(
            word_offsets.astype(np.int32), path_ids[piece_starts]
        )


def encode_documents(
    docs: DataFrame, model: UnigramModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row's full `text` as `token_ids` without a shuffle, retaining the `keep` columns.

    `n_tokens` is the total token count. `n_byte_tokens` counts the byte fallback tokens used for
    out-of-vocabulary characters, including a literal space marker. `round_trip` indicates whether
    decoding the IDs reproduces the text. Empty text gives an empty list, and null text gives null
    `token_ids`. Rows are encoded independently, so null or duplicate document IDs and extra columns
    have no effect. Empty input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model_bc.value.encode(texts)
        offsets = ids.offsets.to_numpy()
        fallbacks = np.flatnonzero(
            np.isin(ids.values.to_numpy(), model_bc.value.byte_ids)
        )
        counts = np.diff(offsets).astype(np.int64), np.diff(
            np.searchsorted(fallbacks, offsets)
        )
        round_trip = pc.equal(model_bc.value.decode(ids), texts).fill_null(True)
        return [ids, *map(pa.array, counts), round_trip]

    schema = (
        "token_ids array<int>, n_tokens long, n_byte_tokens long, round_trip boolean"
    )
    return map_column(docs, "text", encode_batch, schema, keep, ENCODE_SLICE_BYTES)


def decode_documents(
    encoded_docs: DataFrame, model: UnigramModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `token_ids` to `text`, retaining the `keep` columns.

    Null `token_ids` decode to null. Control, null and out-of-vocabulary IDs are skipped.
    """
    model_bc = encoded_docs.sparkSession.sparkContext.broadcast(model)
    return map_column(
        encoded_docs,
        "token_ids",
        lambda ids: [model_bc.value.decode(ids)],
        "text string",
        keep,
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document into piece IDs, with a round-trip decoding check."""
    return encode_documents(
        read_documents(spark, data_dir), UnigramModel.load(spark, model_path)
    )
