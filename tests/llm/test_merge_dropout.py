"""Tests for merge dropout: parity with SentencePiece and a reference BPE merge loop, and lossless round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from tracewright.llm.arrays import mix
from tracewright.llm.merge_dropout import MergeCodec, decode_texts, encode_texts
from tracewright.llm.vocabulary import DEFAULT_MODEL_FILE

TEXTS = [
    prose(1),
    prose(2, lang="bb"),
    "  two  spaces\t<s></s><0x41> ",
    "日本語 \U0001f9ff",
    "the" * 150,
    " " * 300,
    "",
]


@pytest.fixture(scope="module")
def codec(vocabulary):
    return MergeCodec(vocabulary)


def encode(
    codec: MergeCodec, texts: list[str | None], dropout: float, seed: int = 7
) -> list[list[int]]:
    return codec.encode(
        pa.array(texts, pa.string()), np.full(len(texts), seed), dropout
    ).to_pylist()


def test_ids_match_sentencepiece_without_dropout(codec):
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    assert encode(codec, TEXTS, 0.0) == processor.encode(TEXTS)


@pytest.mark.parametrize("text", [prose(1, 15), "thereon" * 40])
def test_dropout_matches_reference_implementation(codec, vocabulary, text):
    def is_merge_dropped(start: int, piece_id: int) -> bool:
        return mix(mix(np.array([7 + start])) + np.uint64(piece_id))[0] < 0.3 * 2**64

    symbols = list(enumerate(f" {text}"))
    while candidates := [
        (-vocabulary.scores[piece_id], index)
        for index, ((start, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
        if (piece_id := vocabulary.pieces.get(left + right))
        and not is_merge_dropped(start, piece_id)
    ]:
        index = min(candidates)[1]
        symbols[index : index + 2] = [
            (symbols[index][0], symbols[index][1] + symbols[index + 1][1])
        ]
    assert encode(codec, ["other row", text], 0.3)[1] == [
        vocabulary.pieces[piece] for _, piece in symbols
    ]


def test_segmentation_varies_by_seed_and_higher_dropout_yields_more_tokens(codec):
    assert (
        len(
            {
                tuple(encode(codec, [prose(1)], 0.1, seed * 10**9)[0])
                for seed in range(10)
            }
        )
        == 10
    )
    lengths = [
        len(encode(codec, [prose(1)], dropout)[0]) for dropout in (0.0, 0.1, 0.5, 1.0)
    ]
    assert lengths == sorted(set(lengths)) and lengths[-1] == len(prose(1)) + 1


@settings(max_examples=150)
@given(
    st.lists(st.text() | st.sampled_from(EDGE_CASE_TEXTS + TEXTS[2:4]), min_size=1),
    st.floats(0, 1),
)
def test_encode_decode_round_trip_is_lossless(codec, texts, dropout):
    assert (
        codec.decode(
            pa.array(encode(codec, texts, dropout), pa.list_(pa.int32()))
        ).to_pylist()
        == texts
    )


def test_encoding_is_independent_of_partitioning_and_round_trips(spark, vocabulary):
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, *TEXTS, prose(3, 150_000)])
    ]
    rows += [(None, prose(4), None)] * 2
    docs = with_conflicting_columns(make_documents(spark, rows), "token_ids")
    encoded_df = encode_texts(docs, vocabulary, keep=["doc_id"])
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids or [])
        for row in encoded_df.collect()
    )
    assert encoded_df.exceptAll(
        encode_texts(docs.repartition(3), vocabulary, keep=["doc_id"])
    ).isEmpty()
    assert not encoded_df.exceptAll(
        encode_texts(docs, vocabulary, seed=1, keep=["doc_id"])
    ).isEmpty()
    assert_rows_equal(
        decode_texts(encode_texts(docs, vocabulary), vocabulary).select(
            "doc_id", "text", "lang"
        ),
        rows,
    )


def test_invalid_ids_decode_to_replacement_character(spark, vocabulary):
    ids_df = make_df(
        spark,
        "token_ids array<int>",
        [([-1, None, 10**6, int(vocabulary.byte_ids[0xFF])],)],
    )
    assert decode_texts(ids_df, vocabulary).first().text == "�" * 4


def test_empty_input_produces_no_tokens(spark, vocabulary):
    assert (
        decode_texts(
            encode_texts(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
