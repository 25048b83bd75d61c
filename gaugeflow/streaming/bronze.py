"""Streaming ingestion from the broker into the bronze layer."""

import logging
import time
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gaugeflow import schemas
from gaugeflow.config import Streaming
from gaugeflow.functions.documents import is_valid_json, decode_payload
from gaugeflow.functions.numbers import total
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import payloads
from gaugeflow.plans.runs import Flow
from gaugeflow.session import run_concurrently, create_small_dataframe
from gaugeflow.sources.brokers import Broker
from gaugeflow.streaming.runner import CATCH_UP, start

log = logging.getLogger(__name__)

POLL_SECONDS = 0.05

# Spark retains progress for the last 100 batches, more than can complete in this interval.
REPORT_SECONDS = 10


class BronzeIngest:
    """Ingests each topic into its own table with a separate query, so that failures are isolated.

    While running, it appends batch metrics and each topic's status to the progress table.
    `failures` holds the error of each topic whose query failed to start or failed while running.
    """

    def __init__(
        self, lake: Lakehouse, broker: Broker, config: Streaming = Streaming()
    ):
        self.lake = lake
        self.broker = broker
        self.pace = config
        self.queries: dict[str, StreamingQuery] = {}
        self.failures: dict[str, str] = {}
        self.landed = 0
        self._recorded_batch: dict[str, int] = {}

    def run(self) -> dict[str, str]:
        """Start the queries, record progress until all terminate, and return the failures."""
        run_concurrently(
            self.lake.spark,
            *(partial(self._start, topic) for topic in self.pace.topics),
        )
        trigger_seconds = 0 if self.pace.until_caught_up else self.pace.trigger_seconds
        try:
            while self._is_active_after(max(REPORT_SECONDS, trigger_seconds)):
                self._record_progress()
        finally:
            self.stop()
            self._record_progress()
        return self.failures

    def stop(self) -> None:
        """Stop all queries. An interrupted batch stays uncommitted and is retried on restart."""
        for query in self.queries.values():
            query.stop()

    def _start(self, topic: str) -> None:
        try:
            bronze_df = payloads.to_bronze(
                self.broker.stream([topic], self.pace.batch_limit)
            )
            observed_df = bronze_df.observe("landed", count("*").alias("rows"))
            writer = self.lake.bronze(topic).stream_writer(observed_df)
            self.queries[topic] = start(writer, self.lake, f"bronze_{topic}", self.pace)
        except Exception as error:
            log.exception("topic %s did not start", topic)
            self.failures[topic] = str(error)

    def _is_active_after(self, timeout_seconds: float) -> bool:
        deadline = time.monotonic() + timeout_seconds
        while any(query.isActive for query in self.queries.values()):
            if time.monotonic() >= deadline:
                return True
            time.sleep(POLL_SECONDS)
        return False

    def _record_progress(self) -> None:
        rows = [row for topic in self.pace.topics for row in self._news(topic)]
        self.landed += sum(row.get("row_count", 0) for row in rows)
        table = self.lake.ingest_progress
        table.add(create_small_dataframe(self.lake.spark, rows, table.schema))

    def _news(self, topic: str) -> list[dict]:
        """Return a row per batch completed since the last report, or a status-only row if none."""
        query, batches = self.queries.get(topic), []
        if query is not None:
            if error := query.exception():
                self.failures[topic] = str(error)
            for progress in query.recentProgress:
                metrics = progress.observedMetrics.get("landed")
                if metrics and progress.batchId > self._recorded_batch.get(topic, -1):
                    self._recorded_batch[topic] = progress.batchId
                    batches.append(_batch_metrics(progress, metrics["rows"]))
        status = {
            "topic": topic,
            "is_active": query is not None and query.isActive,
            "error": self.failures.get(topic),
            "recorded_at": datetime.now(UTC),
        }
        log.info(
            "%d rows landed: %s", sum(batch["row_count"] for batch in batches), status
        )
        return [{**status, **batch} for batch in batches or [{}]]


def _batch_metrics(progress, row_count: int) -> dict:
    duration_ms = max(progress.batchDuration, 1)
    return {
        "batch_id": progress.batchId,
        "row_count": row_count,
        "duration_ms": duration_ms,
        "rows_per_second": row_count * 1000 / duration_ms,
    }


def land_available(lake: Lakehouse, broker: Broker) -> Flow:
    """Ingest all pending messages. If a topic fails, raise after the others have finished."""
    ingest = BronzeIngest(lake, broker, CATCH_UP)
    if failures := ingest.run():
        raise RuntimeError(f"some topics were not landed: {failures}")
    return Flow(ingest.landed, ingest.landed)


def summarize_progress(progress_df: DataFrame) -> DataFrame:
    """Aggregate the progress table by topic."""
    row_count = col("row_count")
    processing_ms = F.sum(when(row_count > 0, col("duration_ms")))
    throughput = coalesce(try_divide(F.sum(row_count) * 1000, processing_ms), lit(0.0))
    return progress_df.groupBy("topic").agg(
        total(row_count).alias("rows_processed"),
        (count("error") > 0).alias("has_failed"),
        count_if(row_count > 0).alias("batch_count"),
        throughput.alias("rows_per_second"),
    )


def start_parsed_ingest(
    lake: Lakehouse,
    broker: Broker,
    config: Streaming,
    topic: str = schemas.WARNINGS_TOPIC,
) -> StreamingQuery:
    """Ingest one topic, parsing each response before it is written."""
    parsed_df = payloads.to_parsed_bronze(
        broker.stream([topic], config.batch_limit), topic
    )
    return start(
        lake.parsed_bronze(topic).stream_writer(parsed_df),
        lake,
        f"parsed_{topic}",
        config,
    )


def start_routing(lake: Lakehouse, broker: Broker, config: Streaming) -> StreamingQuery:
    """Write valid messages to `route=passed` and dead letters, with a reason, to `route=dead`.

    Both partitions share one sink, so each batch is committed to them atomically.
    """
    routed_df = with_routes(
        broker.stream(batch_limit=config.batch_limit), config.topics
    )
    return start(lake.routed_messages.stream_writer(routed_df), lake, "routing", config)


def with_routes(
    messages: DataFrame, topics: Sequence[str] = schemas.TOPICS
) -> DataFrame:
    """Add each message's rejection `reason` (null if valid) and its `route`."""
    payload = col("payload")
    reason = (
        when(~col("topic").isin(*topics), "unknown_topic")
        .when(payload.isNull() | (length(payload) == 0), "empty_payload")
        .when(~is_valid_json(payload.cast("string")), "invalid_json")
    )
    route = when(isnull("reason"), "passed").otherwise("dead")
    return messages.withColumn("reason", reason).withColumn("route", route)


def read_dead_letters(lake: Lakehouse) -> DataFrame:
    """Read the dead-letter messages, with payloads decoded as text for review."""
    payload_text = decode_payload(col("payload")).alias("payload_text")
    dead_letters = lake.routed_messages.read().filter("route = 'dead'")
    return dead_letters.select(
        "topic", "msg_partition", "msg_offset", "broker_time", "reason", payload_text
    )
