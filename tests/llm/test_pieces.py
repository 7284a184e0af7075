"""Tests for unigram tokenization: parity with sentencepiece and brute force, and round trips."""

import random
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from chartmill.llm.pieces import (
    BYTE_PIECES,
    SPACE_MARKER,
    UnigramModel,
    decode_documents,
    encode_documents,
    tokenized_documents,
)
from chartmill.llm.trie import STOP_SYMBOL, DoubleArrayTrie
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    BLANK_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

NORMAL, UNKNOWN, BYTE = 1, 2, 6


@pytest.fixture(scope="module")
def model(spark):
    return UnigramModel.load(spark)


def serialize_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model to protobuf, with byte fallback and whitespace preserved."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(text, 0, BYTE) for text in BYTE_PIECES),
    ]
    pieces += [encode_piece(text, score, NORMAL) for text, score in scores.items()]
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return (
        b"".join(pieces)
        + encode_field(2, unigram_with_byte_fallback)
        + encode_field(3, preserve_whitespace)
    )


@given(
    st.sets(st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=4).map(bytes)),
    st.data(),
)
def test_trie_finds_all_key_occurrences(keys, data):
    text, keys = bytes(data.draw(st.lists(st.sampled_from(b"\0abc\xff")))), sorted(keys)
    trie = DoubleArrayTrie.of({key: key_id for key_id, key in enumerate(keys)})
    actual = [
        pair
        for _, *matches in trie.matches(np.array([*text, STOP_SYMBOL]))
        for pair in zip(*matches)
    ]
    positions = range(len(text))
    assert sorted(actual) == [
        (pos, key_id)
        for pos in positions
        for key_id, key in enumerate(keys)
        if text.startswith(key, pos)
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("abé "),
)
def test_encode_selects_highest_scoring_segmentation(scores, text):
    scores |= dict.fromkeys(f"abé{SPACE_MARKER}", -4)

    @cache
    def get_best_score(suffix):
        candidates = (piece for piece in scores if suffix.startswith(piece))
        return max(
            (
                scores[piece] + get_best_score(suffix[len(piece) :])
                for piece in candidates
            ),
            default=0,
        )

    model = UnigramModel.of([*scores, *BYTE_PIECES], [*scores.values(), *[0] * 256])
    token_ids = model.encode(pa.array([text]))[0].as_py()
    assert model.scores[token_ids].sum() == get_best_score(
        (text and f" {text}").replace(" ", SPACE_MARKER)
    )


def test_token_ids_match_sentencepiece(spark, sample_dir, tmp_path, model):
    # Round scores to multiples of 1/8 so that sentencepiece's single-precision sums are exact.
    scores = {
        surface.decode().replace(" ", SPACE_MARKER): round(score * 8) / 8
        for surface, score in zip(model.surfaces[259:].tolist(), model.scores[259:])
    }
    (tmp_path / "unigram.model").write_bytes(serialize_unigram_model(scores))
    texts = [text for (text,) in read_stored_rows(sample_dir, "documents", "text")]
    texts += [
        "",
        " ",
        "  two  spaces ",
        "tab\tand\nbreak",
        "𓀀 rare 𝔘nicode 梦",
        "=" * 99,
    ]
    actual = UnigramModel.load(spark, str(tmp_path / "unigram.model")).encode(
        pa.array(texts)
    )
    assert actual.tolist() == SentencePieceProcessor(
        str(tmp_path / "unigram.model")
    ).encode(texts)


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(f" a<s>\0{SPACE_MARKER}"), min_size=1))
def test_round_trips_arbitrary_text(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).tolist() == texts


def test_round_trips_sample_documents(spark, sample_dir, model):
    encoded_df = tokenized_documents(spark, sample_dir)
    decoded_df = decode_documents(encoded_df, model, keep=("round_trip", "doc_id"))
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(decoded_df, [(True, *row) for row in rows])


def test_handles_edge_case_rows(spark, model):
    long_texts = [generate_text(random.Random(1), 300_000), "a" * 30_000]
    rows = [
        *enumerate([*BLANK_TEXTS, SPACE_MARKER, *long_texts]),
        (None, "x"),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "token_ids n_tokens column_0"
    )
    encoded_df = encode_documents(docs_df, model, keep=docs_df.columns)
    assert_same_rows(decode_documents(encoded_df, model), rows)
    counts_df = encoded_df.where("doc_id IN (0, 1, 3)").selectExpr(
        "n_tokens", "n_byte_tokens", "round_trip"
    )
    assert_same_rows(counts_df, [(0, 0, True), (0, 0, True), (4, 3, True)])
    assert encode_documents(documents(spark, []), model).collect() == []


def test_tolerates_undecodable_ids_and_rejects_invalid_vocabularies(model):
    letter_id, lead_byte_id = model.byte_ids[[0x41, 0xC3]].tolist()
    token_ids = pa.array(
        [[1, letter_id, None, -1, 99_999, 2], [lead_byte_id]], pa.list_(pa.int32())
    )
    assert model.decode(token_ids).tolist() == ["A", "\N{REPLACEMENT CHARACTER}"]
    for pieces in (["a"], [f"a{SPACE_MARKER}b", *BYTE_PIECES]):
        with pytest.raises(ValueError):
            UnigramModel.of(pieces, [0] * len(pieces))
