"""Message brokers: Kafka and a file-based substitute backed by a Parquet directory.

Both read and write messages using the columns of `schemas.MESSAGES`.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from gaugeflow import schemas
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import Table, as_is

KAFKA_SCHEME = "kafka://"

# Each API response is sent as a single message, and a month of history can reach this size.
MAX_MESSAGE_BYTES = 20 * 1024 * 1024
RECORD_OVERHEAD_BYTES = 4096


class Broker(Protocol):
    """Broker interface used by the jobs. Omitting `topics` selects all topics."""

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        """Read the currently available messages as a batch."""

    def stream(
        self, topics: Sequence[str] = (), batch_limit: int | None = None
    ) -> DataFrame:
        """Stream messages from the earliest offset, skipping any that have been lost."""

    def publish(
        self, messages: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame | None:
        """Publish `topic`, `msg_key` and `payload`, sorted by `order` within each key.

        Returns individually rejected rows, if the broker can reject any. Raises if the send fails.
        """


def open_broker(
    spark: SparkSession, address: str, kafka_options: Mapping[str, str] | None = None
) -> Broker:
    """Return a `KafkaBroker` for `kafka://host:port[,host:port]`, otherwise a `FolderBroker`."""
    if not address:
        raise ValueError("no broker is set: give kafka://host:port or a folder")
    if address.startswith(KAFKA_SCHEME):
        return KafkaBroker(
            spark, address.removeprefix(KAFKA_SCHEME), kafka_options or {}
        )
    return FolderBroker(spark, address)


@dataclass(frozen=True)
class KafkaBroker:
    """Broker backed by Kafka. Requires Spark's Kafka connector; `options` are passed to it."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        return from_kafka(
            self.spark.read.load(format="kafka", **self.read_options(topics))
        )

    def stream(
        self, topics: Sequence[str] = (), batch_limit: int | None = None
    ) -> DataFrame:
        options = self.read_options(topics, batch_limit)
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        size_ok = (
            coalesce(length("payload"), lit(0))
            <= MAX_MESSAGE_BYTES - RECORD_OVERHEAD_BYTES
        )
        to_kafka(messages.filter(size_ok), order).write.save(
            format="kafka", **self.write_options()
        )
        return messages.filter(~size_ok)

    def read_options(
        self, topics: Sequence[str], batch_limit: int | None = None
    ) -> dict[str, str]:
        """Return the Kafka source options."""
        subscription = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **subscription,
            **({"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.compression.type": "gzip",
            "kafka.max.request.size": str(MAX_MESSAGE_BYTES),
            **self.options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the message schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        "topic",
        col("partition").alias("msg_partition"),
        col("timestamp").alias("broker_time"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
    )


def to_kafka(messages: DataFrame, order: Sequence[str]) -> DataFrame:
    """Convert messages to Kafka sink records.

    Kafka only preserves order per producer, so messages with the same key must share a task.
    Messages with a null key are distributed evenly. An empty `order` skips the shuffle.
    """
    if order:
        shuffle_key = when(isnull("msg_key"), xxhash64(*order)).otherwise(
            xxhash64("msg_key")
        )
        messages = messages.repartition(shuffle_key).sortWithinPartitions(*order)
    return messages.select(
        "topic", col("msg_key").alias("key"), col("payload").alias("value")
    )


@dataclass(frozen=True)
class FolderBroker:
    """Broker backed by Parquet files, for replays and for running without Kafka.

    Streams read whole files, so `batch_limit` counts files rather than messages.
    """

    spark: SparkSession
    path: str
    partitions: int = 3

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        return _filter_by_topics(self._table().read(), topics)

    def stream(
        self, topics: Sequence[str] = (), batch_limit: int | None = None
    ) -> DataFrame:
        return _filter_by_topics(self._table().stream(batch_limit), topics)

    def publish(self, messages: DataFrame, order: Sequence[str] = ()) -> None:
        """Append messages, assigning each a topic partition and that partition's next offset.

        Topic partitions can be skewed, so offsets are not assigned with a single window. Instead,
        each task numbers its own slice, continuing from the preceding slices. Payloads are only
        shuffled when `order` is given.
        """
        null_key_hash = F.hash(*order) if order else F.hash("payload")
        partition_hash = when(isnull("msg_key"), null_key_hash).otherwise(
            F.hash("msg_key")
        )
        partition_cols = ["topic", "msg_partition"]
        routed_df = messages.withColumn(
            "msg_partition", pmod(partition_hash, lit(self.partitions))
        )
        sort_fn = routed_df.orderBy if order else routed_df.sortWithinPartitions
        sorted_df = materialize(
            sort_fn(*partition_cols, *order)
            .select(*partition_cols, "msg_key", "payload")
            .withColumns(
                {"slice": spark_partition_id(), "row": monotonically_increasing_id()}
            )
        )

        end_offsets = self._end_offsets()
        running_count = F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy("slice")
        )
        first_offset = coalesce("end", lit(0)) + running_count - col("count")
        offset_shifts = (
            sorted_df.groupBy(*partition_cols, "slice")
            .agg(count("*").alias("count"), F.min("row").alias("first_row"))
            .join(end_offsets, partition_cols, "left")
            .select(
                *partition_cols,
                "slice",
                (first_offset - col("first_row")).alias("shift")
            )
        )
        # Safe to broadcast: there is at most one row per task and topic partition.
        joined_df = sorted_df.join(broadcast(offset_shifts), [*partition_cols, "slice"])
        metadata = {
            "msg_offset": col("row") + col("shift"),
            "broker_time": current_timestamp(),
        }
        self.deliver(joined_df.withColumns(metadata))

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and broker time."""
        self._table().append(messages, layout=as_is)

    def _end_offsets(self) -> DataFrame:
        """Return the next offset for each topic partition without reading payloads."""
        by_partition = self.read().groupBy("topic", "msg_partition")
        return materialize(by_partition.agg((F.max("msg_offset") + 1).alias("end")))

    def _table(self) -> Table:
        return Table(self.spark, self.path, schemas.MESSAGES)


def replay(
    messages: DataFrame, broker_dir: str, num_batches: int
) -> Iterator[FolderBroker]:
    """Replay recorded messages to a `FolderBroker` in roughly equal batches by broker time.

    Yields the broker after each batch so a stream can catch up before the next, which bounds
    micro-batch size during a backfill. Messages with the same broker time stay in one batch.
    """
    broker = FolderBroker(messages.sparkSession, broker_dir)
    epoch_seconds = unix_seconds("broker_time")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (
        messages.agg(percentile_approx(epoch_seconds, quantiles)).first()[0] or []
    )
    for start, end in pairwise([None, *sorted(set(boundaries[:-1])), None]):
        batch_df = messages
        if start is not None:
            batch_df = batch_df.filter(
                col("broker_time") >= timestamp_seconds(lit(start))
            )
        if end is not None:
            batch_df = batch_df.filter(col("broker_time") < timestamp_seconds(lit(end)))
        # Large historical payloads arrive in bursts; rebalance to avoid skew when parsing them.
        broker.deliver(batch_df.hint("rebalance", "msg_offset"))
        yield broker


def _filter_by_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    return messages.filter(col("topic").isin(*topics)) if topics else messages
