"""Tests for slicing text arrays by byte size and caching batch results."""

import pyarrow as pa
import pyarrow.compute as pc

from gaugeflow.llm.texts import BatchCache, slice_by_bytes


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["", "aaa", "bb", "c" * 20, "", "ddddd", "e"])[1:]
    batches = [
        texts[row_slice].to_pylist() for row_slice in slice_by_bytes(texts, limit=5)
    ]
    assert batches == [["aaa", "bb"], ["c" * 20], ["", "ddddd"], ["e"]]


def test_cache_computes_each_string_once_until_budget_is_exceeded():
    cache_misses = []

    def compute_lengths(texts: pa.Array) -> pa.Array:
        cache_misses.extend(texts.to_pylist())
        return pc.utf8_length(texts)

    cache = BatchCache(compute_lengths, pa.int64(), budget=100)
    long_word = "z" * 200
    for words in (["a", "bb"], ["ccc", "bb"], [], [long_word, "a"], ["bb", "a"]):
        assert cache(pa.array(words, pa.large_string())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == ["a", "bb", "ccc", long_word, "bb"]
