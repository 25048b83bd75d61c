"""Word shingling, exact Jaccard similarity and circulant MinHash signatures.

Texts are ASCII-lowercased and split on ASCII whitespace. A text's shingle set contains its distinct
word n-grams of length `shingle_size`. A shorter text yields a single shingle of all its words, and
a text with no words yields an empty set.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from gaugeflow.llm.texts import (
    Words,
    ngram_hashes,
    map_texts,
    mix64,
    lengths_to_offsets,
    to_strings,
)

UNIVERSE_BITS = 20
SHINGLES_PER_BATCH = 256

SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's shingle set as a sorted array of 64-bit hashes."""
    words = Words.split(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingles = mix64(ngram_hashes(word_hashes, shingle_size))
    for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
        if count < shingle_size:
            yield mix64(ngram_hashes(word_hashes[start : start + count], max(count, 1)))
        else:
            sorted_hashes = np.sort(shingles[start : start + count - shingle_size + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


def shingle_hashes(text: Column | str, shingle_size: int) -> Column:
    """Return a column with each text's shingle set as an array of 64-bit hashes."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, shingle_size))
        offsets = pa.array(
            lengths_to_offsets([len(hashes) for hashes in sets]), pa.int32()
        )
        return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    return map_texts(text, lambda: hash_shingles, "array<long>")


def are_similar(
    left_text: Column | str,
    right_text: Column | str,
    shingle_size: int,
    threshold_pct: int,
) -> Column:
    """Check whether the Jaccard similarity of two texts is at least `threshold_pct` percent.

    Compares the shingles themselves rather than their hashes, so the result is exact.
    """

    @arrow_udf("boolean")
    def are_similar_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @lru_cache(4)
        def to_shingle_set(text: bytes) -> set:
            words = text.lower().split()
            return set(
                zip(*(words[shift:] for shift in range(min(shingle_size, len(words)))))
            )

        def meets_threshold(left: set, right: set) -> bool:
            overlap = len(left & right)
            return overlap > 0 and 100 * overlap >= threshold_pct * (
                len(left) + len(right) - overlap
            )

        for columns in batches:
            sets = (
                map(to_shingle_set, to_strings(column.cast(pa.large_binary())))
                for column in columns
            )
            yield pa.array(map(meets_threshold, *sets), pa.bool_())

    return are_similar_udf(left_text, right_text)


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which computes a full signature from only two permutations.

    The first permutation is applied to the input set. Signature value `k` is the minimum of the
    second permutation, circularly shifted by `k`, over the permuted set. An element's values for
    all shifts are contiguous in memory, so no hashing is needed per signature value.
    """

    def __init__(
        self, num_hashes: int, seed: int = 0, universe_bits: int = UNIVERSE_BITS
    ):
        rng = np.random.default_rng(seed)
        self._drop_bits = 64 - universe_bits
        self.first, self.second = (
            rng.permutation(1 << universe_bits).astype(np.int32) for _ in range(2)
        )
        wrapped = np.resize(self.second, len(self.second) + num_hashes - 1)
        self._shifts = sliding_window_view(wrapped, num_hashes)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty set, using each hash's high bits as its element id."""
        permuted = self.first[hashes >> self._drop_bits]
        batch_starts = range(0, len(permuted), SHINGLES_PER_BATCH)
        minima = [
            self._shifts[permuted[i : i + SHINGLES_PER_BATCH]].min(axis=0)
            for i in batch_starts
        ]
        return np.minimum.reduce(minima)


def minhash_sketch(
    text: Column | str, shingle_size: int, num_bands: int, rows_per_band: int, seed: int
) -> Column:
    """Return a struct column with each text's MinHash sketch.

    The fields are `n_shingles`, a 128-bit `fingerprint` of the shingle set, and `bands`, which has
    one LSH bucket key per band. A text with no words has a null fingerprint and empty `bands`.
    """

    def build_sketcher():
        minhash = CirculantMinHash(num_bands * rows_per_band, seed)

        def sketch_texts(texts: pa.Array) -> pa.Array:
            sets = list(shingle_sets(texts, shingle_size))
            signatures = np.array(
                [minhash(hashes) for hashes in sets if len(hashes)], np.uint64
            )
            band_keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
            for band_row in signatures.reshape(-1, rows_per_band, num_bands).swapaxes(
                0, 1
            ):
                band_keys = mix64(band_keys + band_row)
            offsets = pa.array(
                lengths_to_offsets([num_bands * bool(len(hashes)) for hashes in sets]),
                pa.int32(),
            )
            digests = [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in sets
            ]
            fields = [
                [len(hashes) for hashes in sets],
                pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(offsets, band_keys.ravel().view(np.int64)),
            ]
            return pa.StructArray.from_arrays(fields, SKETCH_TYPE.names)

        return sketch_texts

    return map_texts(text, build_sketcher, from_arrow_type(SKETCH_TYPE))
