"""Write web pages to WARC archives and read archives in parallel splits.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore emits every candidate record with the offset of its successor, and only the chain
starting at offset 0 is treated as valid. That chain is resolved by pointer jumping, first within
each split and then across splits. The number of iterations is logarithmic in the largest file size.
"""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gaugeflow.llm.skew import with_group_aggregates
from gaugeflow.llm.storage import (
    create_file,
    distribute_reads,
    create_output_folder,
    open_file,
)
from gaugeflow.llm.warc_records import (
    GZIP_WBITS,
    ArchiveRange,
    format_record,
    parse_record,
)
from gaugeflow.sources.scratch import materialize

SPLIT_BYTES = 4 << 20
SPLITS_PER_TASK = 16
BATCH_BYTES = 8 << 20

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    target_file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the number of files.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id`
    stores the payload and the others become revisit records. Duplicate rows each get a record, and
    a row with a null id is always a response record. Null html is written as an empty payload, and
    whitespace in URLs is percent-encoded. Payloads are never truncated; other columns are ignored.

    Output rolls over to a new file at `target_file_bytes`. The folder must be new or empty. An
    empty DataFrame produces no files.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (format_record(**row, date=date) for row in rows)
        if compress:
            records = (zlib.compress(record, wbits=GZIP_WBITS) for record in records)
        for file_index, first_record in enumerate(records):
            file_name = f"part-{TaskContext.get().partitionId():07}-{file_index:05}.warc{'.gz' * compress}"
            with create_file(f"{folder}/{file_name}") as stream:
                bytes_written = stream.write(first_record)
                while bytes_written < target_file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += stream.write(record)
            yield pa.record_batch({"name": [file_name]})

    payloads_with_revisits = _with_revisits(payloads, min_revisit_bytes)
    return payloads_with_revisits.mapInArrow(write_partition, "name string").count()


def _with_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Add `refers_to`, matching on digests to avoid shuffling duplicate payloads to one task."""
    # Use SHA-256 because SHA-1 collisions do occur on the web.
    hashed = payloads.withColumn("content", unhex(sha2("payload", 256)))
    dedup_candidates = hashed.where(length("payload") >= min_bytes).select(
        "page_id", "content"
    )
    revisits = with_group_aggregates(
        materialize(dedup_candidates),
        "content",
        "page_id",
        refers_to=(F.max, col("page_id")),
    ).where("page_id != refers_to")
    joined = hashed.join(
        materialize(revisits.distinct()), ["page_id", "content"], "left"
    )
    return joined.drop("content")


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files in a folder into a DataFrame with `RECORD_SCHEMA`.

    `payload_bytes` and the hex SHA-1 `payload_digest` describe the full payload, even for revisit
    records, whose `payload` is null. `page_id` and `refers_to` are null in archives from other
    writers. A corrupt or truncated record fails the read if `strict` is set; otherwise that file
    is read only up to the bad record.
    """
    archives = (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter="*.{warc,warc.gz}")
        .select("path", ceil(col("length") / split_bytes).alias("splits"))
        .where("splits > 0")
    )
    total_splits, max_splits = (
        n or 0 for n in archives.agg(F.sum("splits"), F.max("splits")).first()
    )
    splits = archives.select(
        "path", explode(sequence(lit(0), col("splits") - 1)).alias("number")
    )
    candidates = materialize(
        _find_candidate_records(
            distribute_reads(splits, total_splits, SPLITS_PER_TASK), split_bytes
        )
    )
    entry_offsets = _find_split_entry_offsets(
        archives.select("path", lit(0).alias("offset")), candidates, max_splits
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for entry in (row for batch in batches for row in batch.to_pylist()):
            for record in _read_split_records(
                entry["path"], entry["offset"], split_bytes, strict
            ):
                buffer.append(record)
                buffer_bytes += len(record["payload"] or b"") + 1024
                if buffer_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    tasks = distribute_reads(entry_offsets, total_splits, SPLITS_PER_TASK)
    return tasks.mapInArrow(read_splits, from_arrow_schema(RECORD_SCHEMA))


def _find_candidate_records(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Find each candidate record, its successor, and where its chain ends or exits the split."""

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            start = split["number"] * split_bytes
            with open_file(split["path"]) as file:
                archive = ArchiveRange(file, start, start + split_bytes)
                candidates = (
                    (offset, archive.successor(offset))
                    for offset in archive.magic_offsets()
                )
                links = [
                    (offset, next_offset)
                    for offset, next_offset in candidates
                    if next_offset
                ]
            if links:
                offsets, next_offsets = map(np.array, zip(*links))
                yield pa.record_batch(
                    {
                        "path": pa.repeat(split["path"], len(links)),
                        "offset": offsets,
                        "successor": next_offsets,
                        "target": next_offsets[_find_chain_ends(offsets, next_offsets)],
                    }
                )

    return splits.mapInArrow(
        scan_splits, "path string, offset long, successor long, target long"
    )


def _find_chain_ends(offsets: np.ndarray, next_offsets: np.ndarray) -> np.ndarray:
    """For each candidate in a split, return the index of the last candidate in its chain."""
    next_indices = np.searchsorted(offsets, next_offsets).clip(max=len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == next_offsets, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return pointers


def _find_split_entry_offsets(
    file_starts: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Return the offsets where the record chain from offset 0 enters each split or breaks."""
    join_keys = ["path", "offset"]

    def select_target_offsets(jumps: DataFrame) -> DataFrame:
        return jumps.select("path", col("target").alias("offset"))

    jumps = candidates.join(
        file_starts.union(select_target_offsets(candidates).distinct()),
        join_keys,
        "left_semi",
    )
    jumps = materialize(
        jumps.select(*join_keys, "target", (col("offset") == 0).alias("reached"))
    )
    # Pointer jumping: mark the targets of reached offsets, then double every pointer's stride.
    for _ in range(max(max_splits - 1, 0).bit_length()):
        reached_targets = select_target_offsets(jumps.where("reached")).withColumn(
            "marked", lit(True)
        )
        next_jumps = jumps.select(
            "path", col("offset").alias("target"), col("target").alias("far")
        )
        jumps = materialize(
            jumps.join(reached_targets, join_keys, "left")
            .join(next_jumps, ["path", "target"], "left")
            .select(
                *join_keys,
                col("far").alias("target"),
                coalesce("marked", "reached").alias("reached"),
            )
        )
    reachable = candidates.join(jumps.where("reached"), join_keys, "left_semi")
    return file_starts.union(select_target_offsets(reachable))


def _read_split_records(
    path: str, offset: int, split_bytes: int, strict: bool
) -> Iterator[dict]:
    """Yield the records from a verified offset to the end of its split."""
    with open_file(path) as file:
        archive = ArchiveRange(file, offset, (offset // split_bytes + 1) * split_bytes)
        while offset < archive.end:
            next_offset = archive.successor(offset)
            if next_offset is None:
                if strict:
                    raise ValueError(f"{path} has no whole record at offset {offset}")
                return
            yield {"path": path, "offset": offset} | parse_record(
                archive.record(offset, next_offset)
            )
            offset = next_offset
