"""Helpers for vectorised text UDFs: size-bounded batching, word splitting and per-worker caching."""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

Value = TypeVar("Value")
ArrayFunction = Callable[[pa.Array], pa.Array]

SLICE_BYTES = 2 << 20

# By default Spark sends up to 10,000 documents per batch, buffered in both the JVM and Python.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES - SLICE_BYTES // 8


def sanitize_text(text: Column | str) -> Column:
    """Coerce a text column to valid UTF-8, replacing nulls with empty strings."""
    text = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def release_memory() -> None:
    """Run garbage collection and return unused Arrow memory to the operating system."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def cache_per_worker(factory: Callable[[], Value]) -> Callable[[], Value]:
    """Broadcast `factory` and return a getter that calls it once per Python worker.

    The result is cached across tasks. Also caps the Arrow batch size for the session, unless it is
    already configured.
    """
    spark = SparkSession.active()
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            release_memory()
            cache["value"] = pickle.loads(cache["recipe"])()
        return cache["value"]

    return get_or_create


def map_texts(
    text: Column | str, factory: Callable[[], ArrayFunction], return_type: str
) -> Column:
    """Map each text to one value, applying the function built by `factory` to bounded slices."""
    get_function = cache_per_worker(factory)

    @arrow_udf(return_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_bytes(texts):
                yield get_function()(texts[rows])

    # Mark as nondeterministic, or the optimizer may inline the UDF into every filter and field using it.
    return map_texts_udf.asNondeterministic()(sanitize_text(text))


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `limit` bytes. An oversized text is kept whole in its own slice."""
    return slice_by_offsets(to_bytes(texts)[1], limit)


def slice_by_offsets(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of items whose offsets span at most `limit`, or a single oversized item."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the `len(texts) + 1` offsets delimiting them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from a data buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def translate(texts: pa.Array, table: bytes) -> pa.Array:
    """Apply a byte translation table to each text. The table must only remap ASCII bytes."""
    data, offsets = to_bytes(texts)
    return from_bytes(data.tobytes().translate(table), offsets)


def to_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, many times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of `size` consecutive hashes."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count]
    for shift in range(1, size):
        ngrams = mix64(ngrams) + hashes[shift : shift + count]
    return ngrams


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, dictionary-encoded against a shared vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(token_lists.flatten(), "")
        text_indices = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
        return cls.of(token_lists.flatten().filter(non_empty), text_indices, len(texts))

    @classmethod
    def of(cls, words: pa.Array, text_indices: np.ndarray, num_texts: int) -> "Words":
        """Dictionary-encode words. `text_indices` maps each word to its text and must be sorted."""
        encoded = words.dictionary_encode()
        offsets = np.searchsorted(text_indices, np.arange(num_texts + 1))
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, deterministic across processes."""
        vocabulary_bytes = to_strings(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64)[
            self.ids
        ]


class BatchCache:
    """Memoises a vectorised string function per key, within a memory budget in bytes.

    Keys and values are stored in two Arrow arrays, which use a quarter of the memory of a dict.
    """

    def __init__(
        self, compute: ArrayFunction, value_type: pa.DataType, budget: int = 24 << 20
    ):
        self._compute, self._budget = compute, budget
        self._keys = pa.array([], pa.large_string())
        self._values = pa.array([], value_type)

    def __call__(self, unique_keys: pa.Array) -> pa.Array:
        # Build the hash table on the few requested keys, not all stored ones, so it fits in CPU cache.
        positions = pc.index_in(self._keys, unique_keys)
        cache_indices = np.full(len(unique_keys), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        missing_keys = unique_keys.filter(cache_indices < 0)
        if len(missing_keys):
            cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
                len(missing_keys)
            )
            self._values = pa.concat_arrays([self._values, self._compute(missing_keys)])
            self._keys = pa.concat_arrays([self._keys, missing_keys])
        values = self._values.take(cache_indices)
        if self._keys.nbytes + self._values.nbytes > self._budget:
            self._keys, self._values = unique_keys, values
        return values
