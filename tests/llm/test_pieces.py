"""Test BPE dropout against SentencePiece and a naive reference implementation."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallylake.llm.batches import mix64
from tallylake.llm.pieces import DEFAULT_MODEL, PieceModel, decode, encode
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_text,
    to_sorted_tuples,
    with_edge_case_rows,
)

TEXTS = [
    *(generate_text(40, 1, lang) for lang in ("xx", "yy", "zz")),
    *[
        "",
        " ",
        "  a  b ",
        "a" * 200,
        " " * 150 + "x",
        "there" * 30,
        "梦想🫠\0\n\t<s>",
        "1,234.50",
    ],
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


def encode_texts(
    model: PieceModel, texts: list[str], dropout: float
) -> list[list[int]]:
    return model.encode(
        pa.array(texts, pa.string()), np.arange(len(texts)), dropout
    ).to_pylist()


def reference_encode(processor, text: str, seed: int, dropout: float) -> list[int]:
    """Encode text by repeatedly applying the highest-scoring merge that is not dropped out."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    while True:
        candidates = []
        for index, ((position, left), (_, right)) in enumerate(
            zip(symbols, symbols[1:])
        ):
            piece_id = processor.piece_to_id(left + right)
            is_mergeable = not (
                processor.is_unknown(piece_id) or processor.is_control(piece_id)
            )
            if (
                is_mergeable
                and mix64(seed ^ position << 32 ^ piece_id) / 2**64 >= dropout
            ):
                candidates.append(
                    (-processor.get_score(piece_id), index, position, left + right)
                )
        if not candidates:
            break
        _, index, *merged = min(candidates)
        symbols[index : index + 2] = [merged]
    pieces_with_byte_fallback = (
        (
            [piece]
            if processor.piece_to_id(piece)
            else [f"<0x{byte:02X}>" for byte in piece.encode()]
        )
        for _, piece in symbols
    )
    return [
        processor.piece_to_id(piece)
        for pieces in pieces_with_byte_fallback
        for piece in pieces
    ]


def test_token_ids_match_sentencepiece_without_dropout(model, library):
    assert encode_texts(model, TEXTS, 0) == library.encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_dropout_matches_reference_implementation(model, library, dropout):
    expected = [
        reference_encode(library, text, seed, dropout)
        for seed, text in enumerate(TEXTS)
    ]
    assert encode_texts(model, TEXTS, dropout) == expected
    assert library.decode(expected) == TEXTS


@settings(deadline=None, database=None, max_examples=60)
@given(texts=st.lists(st.text() | st.text("▁ at"), min_size=1), dropout=st.floats(0, 1))
def test_arbitrary_text_round_trips(model, texts, dropout):
    ids = pa.array(encode_texts(model, texts, dropout), pa.list_(pa.int32()))
    assert model.decode(ids).to_pylist() == texts


def test_dropout_varies_segmentation_and_increases_token_count(model):
    assert (
        len({tuple(ids) for ids in encode_texts(model, ["international"] * 200, 0.1)})
        > 5
    )
    token_counts = [
        len(encode_texts(model, ["international " * 200], p)[0])
        for p in (0, 0.1, 0.3, 1)
    ]
    assert token_counts == sorted(set(token_counts))


def test_decode_skips_control_null_and_out_of_range_ids(model, library):
    ids = pa.array([[1, *library.encode("hello"), None, -5, 10**6, 2], None, []])
    assert model.decode(ids).to_pylist() == ["hello", None, ""]


def test_edge_cases_round_trip_and_encoding_is_independent_of_partitioning(
    spark, model
):
    rows = with_edge_case_rows([*TEXTS, generate_text(60_000, 2)])
    docs_df = make_documents_df(spark, rows)
    encoded_df = encode(docs_df, model)
    actual = to_sorted_tuples(encoded_df)
    assert all(
        is_lossless and count == len(ids or []) for _, ids, count, is_lossless in actual
    )
    assert to_sorted_tuples(decode(encoded_df, model)) == sort_rows(rows)
    assert (
        to_sorted_tuples(encode(docs_df.coalesce(1), model))
        == actual
        != to_sorted_tuples(encode(docs_df, model, seed=1))
    )
    assert encode(make_documents_df(spark, []), model).isEmpty()
