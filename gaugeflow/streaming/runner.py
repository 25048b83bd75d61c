"""Helpers for starting streaming queries with a name, checkpoint and trigger."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeflow.config import Streaming
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators.entities import READINGS
from gaugeflow.session import Result, cached
from gaugeflow.sources.tables import Table

# Process all available data in a single batch, then stop.
CATCH_UP = Streaming(until_caught_up=True, batch_limit=None)

# Consumers of the readings change log.
FEATURES_READER = "refreshed_features"
GOLD_READER = "refreshed_gold"


def start(
    writer: DataStreamWriter, lake: Lakehouse, name: str, config: Streaming
) -> StreamingQuery:
    """Start a streaming query, resuming from the lakehouse checkpoint for `name`."""
    if config.until_caught_up:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{config.trigger_seconds} seconds")
    return writer.start(
        queryName=f"{lake.catalog.database}.{name}",
        checkpointLocation=lake.checkpoint_path(name),
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def start_stateful_stream(
    writer: DataStreamWriter,
    lake: Lakehouse,
    name: str,
    config: Streaming,
    num_partitions: int,
) -> StreamingQuery:
    """Start a stateful query with `num_partitions` state partitions, each writing a file per batch.

    A query reads the partition count from the session on its first start and keeps it thereafter.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = lake.spark.conf.get(conf_key)
    lake.spark.conf.set(conf_key, num_partitions)
    try:
        return start(writer, lake, name, config)
    finally:
        lake.spark.conf.set(conf_key, original_value)


def build_upsert_writer(
    aggregates: DataFrame,
    table: Table,
    key: Sequence[str],
    after_batch: Callable[[], None] | None = None,
) -> DataStreamWriter:
    """Build a sink that upserts changed aggregates. They are totals, so retries are idempotent."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as cached_df:
            table.upsert(cached_df, key)
        if after_batch:
            after_batch()

    return aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)


def consume_new_rows(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], Result],
    lake: Lakehouse,
    name: str,
) -> list[Result]:
    """Process the rows that have not yet been committed to the checkpoint for `name`.

    Returns one result per batch, or an empty list if there is no new data.
    """
    results = []
    writer = stream_df.writeStream.foreachBatch(
        lambda df, _: results.append(process_batch(df))
    )
    start(writer, lake, name, CATCH_UP).awaitTermination()
    return results


def consume_changes(
    process_batch: Callable[[DataFrame], Result], lake: Lakehouse, consumer: str
) -> list[Result]:
    """Process new rows in the readings change log and record the date the consumer has reached."""
    today = datetime.now(UTC).date()
    results = consume_new_rows(
        lake.change_log(READINGS).stream(), process_batch, lake, consumer
    )
    lake.note(consumer, today.isoformat())
    return results
