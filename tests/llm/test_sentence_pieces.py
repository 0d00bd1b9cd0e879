"""Tests comparing the prefix-table tokenizer with the sentencepiece library."""

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from logwarden.llm import sentence_pieces
from logwarden.llm.corpus import resolve_tokenizer_path
from logwarden.llm.reports import PIECE_MODEL
from logwarden.llm.segments import SegmentEncoder
from logwarden.llm.texts import Texts
from tests.llm.corpora import documents, in_order, edge_case_rows, generate_prose

MODEL = resolve_tokenizer_path(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@cache
def model():
    return sentence_pieces.SentencePieceModel(
        REFERENCE_TOKENIZER.serialized_model_proto()
    )


def test_encode_matches_reference_tokenizer():
    @HYPOTHESIS_SETTINGS
    @given(st.lists(st.text() | st.text(" ▁\naeinrst=-.é"), min_size=1, max_size=4))
    def check(texts):
        assert model().encode(
            pa.array(texts)
        ).to_pylist() == REFERENCE_TOKENIZER.encode(texts)

    check()


def test_encodes_concatenated_pieces_without_pretokenization():
    rng = random.Random(1)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(n).replace("▁", " ")
        for n in range(259, len(REFERENCE_TOKENIZER))
    ]
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(3000)]
    texts += [
        pattern * repeats
        for pattern in (" ", "=", "-", "ab", "*/")
        for repeats in range(1, 70)
    ]
    assert [
        model().encode_segment(f" {text}") for text in texts
    ] == REFERENCE_TOKENIZER.encode(texts)


def test_decode_matches_reference_tokenizer():
    @HYPOTHESIS_SETTINGS
    @given(
        st.lists(
            st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=12
        )
    )
    def check(ids):
        decoded = model().decode(pa.array([ids], pa.list_(pa.int32())))
        assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) if ids else ""]

    check()


def test_segment_cache_eviction_preserves_token_ids():
    encoder = SegmentEncoder(
        lambda segments: [list(s.encode()) for s in segments], 2000
    )
    for seed in range(20):
        texts = Texts.of(pa.array([generate_prose(seed % 7, 40), ""]))
        assert encoder.encode(texts, texts.data == 32).to_pylist() == [
            list(texts.data),
            [],
        ]


def test_rejects_model_with_whitespace_normalization():
    # Append the protobuf field that enables remove_extra_whitespaces.
    modified_proto = REFERENCE_TOKENIZER.serialized_model_proto() + b"\x1a\x02\x20\x01"
    with pytest.raises(ValueError, match="normalization"):
        sentence_pieces.SentencePieceModel(modified_proto)


def test_encodes_and_decodes_edge_case_rows_in_spark(spark):
    rows = edge_case_rows()
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""), text or "")
        for doc_id, text in rows
    ]
    docs = documents(spark, rows)
    assert in_order(sentence_pieces.round_trip(docs, MODEL).collect()) == in_order(
        (doc_id, ids, text.replace("▁", " "), "▁" not in text)
        for doc_id, ids, text in expected
    )
    decoded = sentence_pieces.decode(sentence_pieces.encode(docs, MODEL), MODEL)
    assert in_order(decoded.collect()) == in_order(
        (d, t.replace("▁", " ")) for d, _, t in expected
    )


def test_handles_null_and_out_of_vocabulary_ids(spark):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [None, -1, 10**6])], "doc_id int, ids array<int>"
    )
    decoded = sentence_pieces.decode(ids_df, MODEL).collect()
    assert in_order(decoded) == [(1, ""), (2, REFERENCE_TOKENIZER.decode([0, 0, 0]))]
    assert sentence_pieces.encode(documents(spark, []), MODEL).collect() == []
