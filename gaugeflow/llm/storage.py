"""Task-side file I/O on shared storage, for formats that Spark has no writer for.

Paths are URIs on any file system Arrow supports: a shared mount, HDFS, S3 or GCS.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from gaugeflow.sources import files


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its qualified URI. Raise if the folder is not empty."""
    if files.list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_dirs(spark, folder)
    return files.qualify_path(spark, folder)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that task retries are safe."""
    fs, fs_path = _resolve_filesystem(path)
    folder, _, name = fs_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def distribute_reads(splits_df: DataFrame, num_splits: int, per_task: int) -> DataFrame:
    """Repartition input splits to about `per_task` per task, or fewer to use all available cores."""
    parallelism = splits_df.sparkSession.sparkContext.defaultParallelism
    return splits_df.repartition(
        max(min(num_splits, parallelism), -(-num_splits // per_task), 1)
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
