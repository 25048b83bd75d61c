"""Tests for BPE tokenization, the rANS codec and token file I/O."""

from itertools import accumulate
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from gaugeflow.llm import rans
from gaugeflow.llm.byte_pairs import BytePairEncoder
from gaugeflow.llm.corpus import BYTE_PAIR_TOKENIZER
from gaugeflow.llm.fragments import resolve_tokenizer_path
from gaugeflow.llm.token_files import read_manifest, read_tokens, write_tokens
from tests.llm.build import EDGE_CASE_TEXTS, documents, generate_text

TEXT_FRAGMENTS = [
    *" \n\t\r'.,<>|a1é日😀  \u0085\x1c",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "  ",
]
TRICKY_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return BytePairEncoder(Path(path).read_text(encoding="utf-8"))


@hypothesis.settings(max_examples=500, deadline=None, database=None)
@hypothesis.given(texts=st.lists(TRICKY_TEXT, min_size=1))
def test_pre_tokenization_preserves_token_ids(library, encoder, texts):
    assert encoder(pa.array(texts)).to_pylist() == list(map(library, texts))


def test_normalising_tokenizer_encodes_unsplit_texts():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    actual = BytePairEncoder(Path(path).read_text(encoding="utf-8"))(pa.array(texts))
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("size", [1, 63, 64, 65, 1024, 1025, 20_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 100_000])
def test_blocks_decode_independently(size, vocabulary):
    ids = np.random.default_rng(size).zipf(1.2, size) % vocabulary
    table = rans.build_frequency_table(ids)
    blocks = rans.encode_blocks(ids, table, 1024)
    decoded_blocks = [rans.decode_blocks([block], table)[0] for block in blocks]
    assert np.array_equal(np.concatenate(decoded_blocks), ids)
    assert np.array_equal(
        np.concatenate(rans.decode_blocks(blocks[::-1], table)[::-1]), ids
    )


def test_encoded_size_is_close_to_entropy():
    ids = np.random.default_rng(0).zipf(1.3, 200_000) % 50_000
    counts = np.unique(ids, return_counts=True)[1]
    blocks = rans.encode_blocks(ids, rans.build_frequency_table(ids), 1 << 15)
    bits = 8 * sum(block.words.nbytes + block.states.nbytes for block in blocks)
    assert bits < 1.03 * -(counts * np.log2(counts / len(ids))).sum()


def test_round_trip_orders_documents_across_splits(
    spark, tmp_path, path, library, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 1000) * 350,
        *(generate_text(seed, 80) for seed in range(40)),
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    output_dir = str(tmp_path / "token ids")
    write_tokens(
        documents(spark, rows[::-1]),
        output_dir,
        path,
        2,
        shard_tokens=100,
        block_tokens=4096,
    )
    actual = read_tokens(spark, output_dir, split_tokens=300).orderBy("start").collect()
    expected = [[*library(text), 2] for _, text in rows]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.ids for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )
    assert read_manifest(spark, output_dir).count() > 8
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), output_dir, path, 2)


@pytest.mark.parametrize(("place", "part"), [(30, "the header"), (-2000, "block 0")])
def test_detects_single_bit_corruption(spark, tmp_path, path, place, part):
    write_tokens(documents(spark, [generate_text(1, 3000)]), str(tmp_path), path, 2)
    (shard,) = tmp_path.glob("*.rans")
    # Deliberately corrupt the shard by flipping one bit.
    corrupted = bytearray(shard.read_bytes())
    corrupted[place] ^= 4
    shard.write_bytes(corrupted)
    with pytest.raises(PythonException, match=f"{part} of {shard.name} is damaged"):
        read_tokens(spark, str(tmp_path)).collect()
