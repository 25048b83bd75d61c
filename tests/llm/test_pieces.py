"""Tests for SentencePiece encoding and decoding, checked against the reference library."""

from itertools import product

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.llm import pieces
from gaugeflow.llm.corpus import SENTENCEPIECE_MODEL
from gaugeflow.llm.fragments import resolve_tokenizer_path
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

TRICKY_TEXT = st.text(" ▁\n\r\t.;=-*aeinrst01é日😀", max_size=60) | st.text(max_size=30)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def encoder(model):
    return pieces.Encoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return pieces.Decoder(model)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TRICKY_TEXT, min_size=1, max_size=4))
def test_encoder_matches_sentencepiece(library, encoder, texts):
    assert encoder(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@pytest.mark.parametrize("character", " =-.a\r")
def test_merge_ties_resolve_to_leftmost_pair(library, encoder, character):
    texts = [
        character * length + suffix for length in range(1, 70) for suffix in ("", "x")
    ]
    assert encoder(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoder_matches_sentencepiece_on_concatenated_pieces(library, model, encoder):
    vocab = list(model.ids)
    texts = ["".join(vocab[start::997]) for start in range(997)]
    assert encoder(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=300, deadline=None, database=None)
@given(
    lists=st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31999)), min_size=1)
)
def test_decoder_matches_sentencepiece(library, decoder, lists):
    decoded = decoder(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) if ids else "" for ids in lists]


@pytest.mark.parametrize("character", "é日😀")
def test_control_token_splits_multibyte_character(library, model, decoder, character):
    byte_ids = [model.byte_ids[byte] for byte in character.encode()]
    choices = [*byte_ids, library.bos_id(), library.eos_id(), None]
    sequences = [list(ids) for ids in product(choices, repeat=5)]
    expected = library.decode(
        [[token_id for token_id in ids if token_id is not None] for ids in sequences]
    )
    assert decoder(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == expected


def test_decoder_skips_null_ids_and_rejects_out_of_range_ids(decoder):
    assert decoder(pa.array([None, [None, 264]], pa.list_(pa.int32()))).to_pylist() == [
        "",
        "a",
    ]
    with pytest.raises(ValueError, match="from 0 to 31999"):
        decoder(pa.array([[32000]], pa.list_(pa.int32())))


def test_round_trips_edge_case_long_and_duplicate_rows(spark, library, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 2000) * 170, "ab" * 50_000]
    rows = [
        *enumerate(texts),
        (len(texts), "twice"),
        (len(texts), "twice"),
        (None, "no id"),
    ]
    encoded_df = documents(spark, rows).select(
        "doc_id", pieces.encode("text", model).alias("ids")
    )
    results = collect_sorted_by_id(
        encoded_df.withColumn("decoded", pieces.decode("ids", model))
    )
    expected = [library.encode(text or "", add_eos=True) for _, text in rows]
    assert [row.ids for row in results] == expected
    assert [row.decoded for row in results] == library.decode(expected)
