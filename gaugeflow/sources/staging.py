"""Staging directories that hold rows alongside a table until they are copied into it.

Overwrites are not atomic, and rows derived from the target table cannot be recomputed after an
interrupted write. Staged rows survive the interruption, so the next run can complete the copy.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.sources import files
from gaugeflow.sources.scratch import ScratchFolder

# Entries of a staging directory, in the order they are written.
ROWS = "rows"
PARTITIONS = "partitions.json"
DONE = "done"


@dataclass(frozen=True)
class StagingDir:
    """A directory holding the full replacement data for a set of partitions."""

    spark: SparkSession
    path: str

    def rows(self, ddl: str) -> DataFrame:
        """Read the staged rows using the given DDL schema."""
        return self.spark.read.schema(ddl).parquet(f"{self.path}/{ROWS}")

    def partitions(self) -> set[tuple]:
        """Return the partitions to overwrite even if they have no staged rows."""
        return set(
            map(
                tuple,
                json.loads(files.read_text(self.spark, f"{self.path}/{PARTITIONS}")),
            )
        )

    def mark_done(self) -> None:
        """Create the marker recording that the staged rows have been copied into the table."""
        files.make_dirs(self.spark, f"{self.path}/{DONE}")


@contextmanager
def staged(
    df: DataFrame, partitions: Sequence[tuple], parent: str
) -> Iterator[StagingDir]:
    """Stage `df` in a new directory, deleted if the block succeeds and kept for recovery if not."""
    spark = df.sparkSession
    scratch_dir = ScratchFolder(spark, parent)
    try:
        df.write.parquet(f"{scratch_dir.path}/{ROWS}")
    except Exception:
        scratch_dir.remove()
        raise
    files.create_text(spark, f"{scratch_dir.path}/{PARTITIONS}", json.dumps(partitions))
    yield StagingDir(spark, scratch_dir.path)
    scratch_dir.remove()


def list_pending_stages(spark: SparkSession, parent_dir: str) -> list[StagingDir]:
    """List the staging directories that were fully written but never marked as done."""
    return [
        StagingDir(spark, path)
        for path in files.list_dir(spark, parent_dir)
        if files.exists(spark, f"{path}/{PARTITIONS}")
        and not files.exists(spark, f"{path}/{DONE}")
    ]
