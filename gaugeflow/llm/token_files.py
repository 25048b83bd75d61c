"""Write a corpus as compressed token ids and read it back in parallel.

The output folder contains shard files, whose names sort in document order, and a `_manifest` table
with each shard's offset in the token stream. The shard layout is little-endian throughout:

    preamble   magic bytes, header length and header CRC-32
    header     zlib-compressed: sizes, frequency table, document index, one checkpoint per block
    blocks     the rANS words of each block

A checkpoint stores the location of a block's words, its coder states and the CRC-32 of its token
ids, so a task can decode and verify any range of blocks independently.
"""

import struct
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from gaugeflow.llm.byte_pairs import BytePairEncoder
from gaugeflow.llm.fragments import TOKEN_ID_DTYPE
from gaugeflow.llm.rans import (
    NUM_LANES,
    EncodedBlock,
    decode_blocks,
    encode_blocks,
    build_frequency_table,
)
from gaugeflow.llm.storage import (
    create_file,
    distribute_reads,
    create_output_folder,
    open_file,
)
from gaugeflow.llm.texts import (
    lengths_to_offsets,
    cache_per_worker,
    slice_by_bytes,
    sanitize_text,
)
from gaugeflow.sources.files import qualify_path

MAGIC = b"RANSIDS1"
PREAMBLE_FORMAT = "<8sII"
SIZES_FORMAT = "<III"
FREQUENCY = WORD = np.dtype("<u4")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])
CHECKPOINT_DTYPE = np.dtype(
    [
        ("first_word", "<i8"),
        ("n_words", "<u4"),
        ("crc32", "<u4"),
        ("states", "<u8", NUM_LANES),
    ]
)
MANIFEST_SCHEMA = "name string, n_documents long, n_tokens long"


def write_tokens(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = 1 << 22,
    block_tokens: int = 1 << 15,
) -> None:
    """Tokenise documents, append `eos_id` to each, and write the token ids in `doc_id` order.

    Texts are shuffled once for the sort and tokenised once. A task flushes a shard once it has at
    least `shard_tokens` tokens, builds the shard's frequency table from all of them, and encodes
    them in blocks of `block_tokens`. Documents are never split across shards.

    Null `doc_id`s sort first. Rows with duplicate `doc_id`s are all written, with the text hash as
    a tiebreaker. A null or empty text produces only the EOS token. Only the `doc_id` and `text`
    columns are read.

    The folder must be new or empty, and the output is complete once the manifest exists. An empty
    input produces a manifest with no shards.
    """
    if block_tokens <= 0 or block_tokens % NUM_LANES:
        raise ValueError(f"block_tokens must be a multiple of {NUM_LANES}")
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    folder = create_output_folder(documents_df.sparkSession, folder)
    get_encoder = cache_per_worker(lambda: BytePairEncoder(tokenizer_definition))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            _append_eos_ids(
                batch["doc_id"][rows], get_encoder()(batch["text"][rows]), eos_id
            )
            for batch in batches
            for rows in slice_by_bytes(batch["text"])
        )
        for shard_id, (doc_index, token_ids) in enumerate(
            _gather_shards(encoded_batches, shard_tokens)
        ):
            name = f"part-{TaskContext.get().partitionId():07}-{shard_id:05}.rans"
            with create_file(f"{folder}/{name}") as stream:
                stream.writelines(_serialize_shard(doc_index, token_ids, block_tokens))
            manifest_entry = {
                "name": name,
                "n_documents": len(doc_index),
                "n_tokens": len(token_ids),
            }
            yield pa.RecordBatch.from_pylist([manifest_entry])

    # The unpartitioned window is cheap: it sees one small row per shard (several million tokens).
    start_offset = F.sum("n_tokens").over(Window.orderBy("name")) - col("n_tokens")
    (
        documents_df.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        .orderBy("doc_id", xxhash64("text"))
        .mapInArrow(write_partition, MANIFEST_SCHEMA)
        .withColumn("start", start_offset)
        .write.parquet(f"{folder}/_manifest/shards")
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's `name`, `n_documents`, `n_tokens` and global token offset `start`."""
    return spark.read.schema(f"{MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/_manifest/shards"
    )


def read_tokens(
    spark: SparkSession, folder: str, packed: bool = False, split_tokens: int = 1 << 21
) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` is an array or, if `packed`, a binary value of little-endian 32-bit integers. Shards are
    read in splits of `split_tokens`, and each split decodes only the blocks of the documents that
    start in it. A checksum mismatch fails the read.
    """
    manifest_df = read_manifest(spark, folder)
    split_starts = sequence(lit(0), col("n_tokens") - 1, lit(split_tokens).cast("long"))
    splits_df = manifest_df.select(
        "name", "start", explode(split_starts).alias("first")
    )
    folder = qualify_path(spark, folder)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with open_file(f"{folder}/{split['name']}") as file:
                reader = _ShardReader(file, split["name"])
                doc_index, offsets, token_ids = reader.documents(
                    split["first"], split["first"] + split_tokens
                )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_index["doc_id"].copy(), mask=doc_index["no_id"].copy()
                    ),
                    "start": split["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": _build_id_column(token_ids, offsets - offsets[0], packed),
                }
            )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return distribute_reads(splits_df, splits_df.count(), per_task=16).mapInArrow(
        read_splits, schema
    )


def _append_eos_ids(
    doc_ids: pa.Array, token_lists: pa.ListArray, eos_id: int
) -> tuple[np.ndarray, ...]:
    offsets = token_lists.offsets.to_numpy()
    doc_index = np.empty(len(doc_ids), DOCUMENT_DTYPE)
    doc_index["doc_id"], doc_index["no_id"] = doc_ids.fill_null(0), doc_ids.is_null()
    doc_index["n_tokens"] = np.diff(offsets) + 1
    return doc_index, np.insert(token_lists.values.to_numpy(), offsets[1:], eos_id)


def _gather_shards(
    encoded_batches: Iterator[tuple], shard_tokens: int
) -> Iterator[tuple]:
    buffer, buffered_tokens = [], 0
    for doc_index, token_ids in encoded_batches:
        buffer.append((doc_index, token_ids))
        buffered_tokens += len(token_ids)
        if buffered_tokens >= shard_tokens:
            shard = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            buffered_tokens = 0
            yield shard
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _checksum(token_ids: np.ndarray) -> int:
    return zlib.crc32(token_ids.astype(TOKEN_ID_DTYPE, copy=False))


def _serialize_shard(
    doc_index: np.ndarray, token_ids: np.ndarray, block_tokens: int
) -> list[bytes]:
    frequencies = build_frequency_table(token_ids)
    blocks = encode_blocks(token_ids, frequencies, block_tokens)
    checkpoints = np.empty(len(blocks), CHECKPOINT_DTYPE)
    checkpoints["n_words"] = [len(block.words) for block in blocks]
    checkpoints["first_word"] = lengths_to_offsets(checkpoints["n_words"])[:-1]
    checkpoints["states"] = [block.states for block in blocks]
    checkpoints["crc32"] = [
        _checksum(token_ids[start : start + block_tokens])
        for start in range(0, len(token_ids), block_tokens)
    ]
    sections = (frequencies.astype(FREQUENCY), doc_index, checkpoints)
    sizes = struct.pack(SIZES_FORMAT, block_tokens, len(frequencies), len(doc_index))
    header = zlib.compress(
        b"".join([sizes, *(section.tobytes() for section in sections)])
    )
    preamble = struct.pack(PREAMBLE_FORMAT, MAGIC, len(header), zlib.crc32(header))
    return [preamble, header, *(block.words.astype(WORD).tobytes() for block in blocks)]


def _read_struct(fmt: str, file: pa.NativeFile) -> tuple:
    size = struct.calcsize(fmt)
    return struct.unpack(fmt, file.read(size).ljust(size))


class _ShardReader:
    def __init__(self, file: pa.NativeFile, name: str):
        self._file, self._name = file, name
        magic, header_length, crc32 = _read_struct(PREAMBLE_FORMAT, file)
        if magic != MAGIC or zlib.crc32(header := file.read(header_length)) != crc32:
            raise ValueError(f"the header of {name} is damaged")
        self._words_at = file.tell()
        header = pa.BufferReader(zlib.decompress(header))
        self._block_tokens, n_ids, n_documents = _read_struct(SIZES_FORMAT, header)
        self._frequencies = np.frombuffer(
            header.read(n_ids * FREQUENCY.itemsize), FREQUENCY
        )
        self._index = np.frombuffer(
            header.read(n_documents * DOCUMENT_DTYPE.itemsize), DOCUMENT_DTYPE
        )
        self._checkpoints = np.frombuffer(header.read(), CHECKPOINT_DTYPE)
        self._edges = lengths_to_offsets(self._index["n_tokens"])

    def documents(
        self, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return index entries, token offsets and token ids for documents starting in [start, end)."""
        start_doc, end_doc = np.searchsorted(self._edges[:-1], [start, end])
        offsets = self._edges[start_doc : end_doc + 1]
        token_ids = (
            self._ids(offsets[0], offsets[-1])
            if start_doc < end_doc
            else np.empty(0, TOKEN_ID_DTYPE)
        )
        return self._index[start_doc:end_doc], offsets, token_ids

    def _ids(self, start: int, end: int) -> np.ndarray:
        block_ids = range(start // self._block_tokens, -(-end // self._block_tokens))
        decoded = decode_blocks(
            [self._block(block_id) for block_id in block_ids], self._frequencies
        )
        for block_id, token_ids in zip(block_ids, decoded):
            if _checksum(token_ids) != self._checkpoints["crc32"][block_id]:
                raise ValueError(f"block {block_id} of {self._name} is damaged")
        return np.concatenate(decoded)[start % self._block_tokens :][: end - start]

    def _block(self, block_id: int) -> EncodedBlock:
        first_word, n_words, _, states = self._checkpoints[block_id].item()
        self._file.seek(self._words_at + first_word * WORD.itemsize)
        words = self._file.read(n_words * WORD.itemsize).ljust(n_words * WORD.itemsize)
        n_tokens = min(
            self._block_tokens, self._edges[-1] - block_id * self._block_tokens
        )
        return EncodedBlock(n_tokens, states, np.frombuffer(words, WORD))


def _build_id_column(
    token_ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    if not packed:
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), token_ids)
    byte_offsets = pa.array(offsets * TOKEN_ID_DTYPE.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(token_ids.astype(TOKEN_ID_DTYPE, copy=False))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )
