"""Scratch directories on shared storage, cleaned up by the run that creates them."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.session import is_local
from gaugeflow.sources.files import get_fs_and_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors (`spark.checkpoint.dir`).

    If none is set, local mode falls back to a temporary directory. On a cluster this raises
    instead, because the fallback would silently scatter files across the nodes' local disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeflow-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A uniquely named directory, created under the checkpoint directory by default."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.name = f"gaugeflow_{uuid4().hex}"
        self.path = f"{parent or get_checkpoint_dir(spark)}/{self.name}"
        self._system, self._location = get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)

    def until_exit(self) -> "ScratchFolder":
        """Delete the directory on application exit, so lazy DataFrames can read it until then."""
        self._system.deleteOnExit(self._location)
        return self


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing `df` to shared storage, where it survives executor loss.

    This also gives the optimizer the actual data size, which it only estimates for a derived plan.
    """
    return _write_and_read_back(ScratchFolder(df.sparkSession).until_exit(), df)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` until the context exits, so streaming micro-batches do not leak files."""
    scratch_dir = ScratchFolder(df.sparkSession)
    try:
        yield _write_and_read_back(scratch_dir, df)
    finally:
        scratch_dir.remove()


def _write_and_read_back(scratch_dir: ScratchFolder, df: DataFrame) -> DataFrame:
    path = f"{scratch_dir.path}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
