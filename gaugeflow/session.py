"""Spark session configuration, with helpers for caching and running actions concurrently."""

import math
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

RUNTIME_DEFAULTS = {
    # A JSON object with duplicate keys is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Parquet stores no statistics for the default INT96, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Feed data compresses over 10x, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
}

# In local mode a month of data fits in one default-sized partition, leaving most cores idle.
LOCAL_DEFAULTS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# During a sort, a reading takes about 40x its on-disk size and 7x its shuffle size. Spark sizes
# partitions by those compressed bytes, so default-sized tasks would need gigabytes and spill.
TASK_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "6m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Initial shuffle sizing: on-disk bytes per partition, and the maximum partitions per core.
BYTES_PER_PARTITION = 2 * 1024 * 1024
PARTITIONS_PER_CORE = 128

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(spark_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults, overridden by `spark_conf`."""
    properties = {
        "spark.app.name": "gaugeflow",
        **STARTUP_DEFAULTS,
        **(spark_conf or {}),
    }
    return prepare_session(SparkSession.builder.config(map=properties).getOrCreate())


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults to a session without overriding explicitly set values."""
    for key, value in (
        RUNTIME_DEFAULTS | (LOCAL_DEFAULTS if is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def configure_partition_sizing(
    spark: SparkSession, stored_bytes: int = 0
) -> SparkSession:
    """Configure a session so that larger feed tables produce more tasks rather than larger ones.

    AQE coalesces small shuffle partitions but cannot split those of a window or aggregation,
    so the initial partition count is raised when it is too low for `stored_bytes`.
    """
    prepare_session(spark)
    for key, value in TASK_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    initial_num_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    max_partitions = PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    target_partitions = min(
        math.ceil(stored_bytes / BYTES_PER_PARTITION), max_partitions
    )
    configured = spark.conf.get(initial_num_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if target_partitions > int(configured):
        spark.conf.set(initial_num_key, target_partitions)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def with_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for actions run inside the `with` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result], at_most: int | None = None
) -> list[Result]:
    """Run independent actions concurrently so small jobs can use cores a large job leaves idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(at_most or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost cache blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The bytes of `spark.sql.autoBroadcastJoinThreshold`; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size for rows is within `spark.sql.autoBroadcastJoinThreshold`.

    The optimizer does not see that `explode` multiplies rows, so store such rows before asking.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
