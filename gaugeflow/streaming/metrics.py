"""Streaming feed monitoring: message rates, service call failures and inactive topics."""

from collections.abc import Callable
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, length, window
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.config import Alerts, Streaming
from gaugeflow.functions.numbers import percentage, total
from gaugeflow.functions.times import MINUTE, month_columns, period_index
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import incidents
from gaugeflow.session import cached
from gaugeflow.sources.brokers import Broker
from gaugeflow.sources.service import RATE_LIMITED
from gaugeflow.sources.tables import Table
from gaugeflow.streaming.runner import start, start_stateful_stream, build_upsert_writer

# State is one small row per window regardless of feed volume, so a few partitions are enough.
STATE_PARTITIONS = 4


def ingest_rate(messages: DataFrame) -> DataFrame:
    """Count messages and payload bytes per topic and one-minute window of broker time."""
    return (
        messages.groupBy("topic", window("broker_time", "1 minute"))
        .agg(
            count("*").alias("message_count"),
            total(length("payload")).alias("payload_bytes"),
        )
        .selectExpr(
            "topic", "window.start AS window_start", "message_count", "payload_bytes"
        )
    )


def call_health(calls: DataFrame, max_failure_percentage: float = 5.0) -> DataFrame:
    """Compute failures, rate-limit hits, latency and alert flags for service calls.

    Uses 15-minute windows that slide every 5 minutes.
    """
    status = col("http_status")
    call_count = count("*")
    failed_count = count_if(status.isNull() | ~status.between(200, 299))
    rate_limited_count = count_if(status == RATE_LIMITED)
    metrics = {
        "call_count": call_count,
        "failed_count": failed_count,
        "rate_limited_count": rate_limited_count,
        "failure_percentage": percentage(failed_count, call_count),
        "avg_latency_ms": avg("latency_ms"),
        "failure_alert": failed_count * 100 > call_count * max_failure_percentage,
        "rate_limit_alert": rate_limited_count > 0,
    }
    return (
        calls.groupBy(window("called_at", "15 minutes", "5 minutes"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(col("window.start").alias("window_start"), *metrics)
    )


def start_ingest_rate(
    lake: Lakehouse, broker: Broker, config: Streaming
) -> StreamingQuery:
    """Maintain the ingest rate table. Late messages update the window they belong to."""
    messages = broker.stream(batch_limit=config.batch_limit)
    rates = ingest_rate(_with_watermark(messages, "broker_time", config))
    return _start_upsert_stream(lake, lake.ingest_rate, rates, ["topic"], config)


def start_call_health(
    lake: Lakehouse,
    call_log: Table,
    config: Streaming,
    alert_config: Alerts = Alerts(),
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Maintain the service health table from an append-only call log."""
    calls = _with_watermark(call_log.stream(config.batch_limit), "called_at", config)
    health_df = call_health(calls, alert_config.max_failure_percentage)
    return _start_upsert_stream(
        lake, lake.call_health, health_df, [], config, after_batch
    )


def start_feed_silences(
    lake: Lakehouse,
    broker: Broker,
    config: Streaming,
    alert_config: Alerts = Alerts(),
    as_of: datetime | None = None,
    after_batch: Callable[[datetime], None] | None = None,
) -> StreamingQuery:
    """Maintain a table of gaps in which a topic had no messages for longer than allowed.

    The only state is each topic's activity intervals, one more than its number of gaps. Each batch
    extends or merges them, so a late message can split or remove a gap. A gap that is still open
    at `as_of` (by default, the batch's processing time) has no end time.
    """
    max_silence = alert_config.max_silence_minutes * MINUTE
    intervals_table = lake.active_spells
    messages = broker.stream(config.topics, config.batch_limit).select(
        "topic", "broker_time"
    )
    if as_of is None:
        messages = _with_heartbeat(messages)
    else:
        messages = messages.filter(col("broker_time") <= as_of)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # No gap within a bucket can exceed max_silence, so its first and last timestamps suffice.
        buckets = batch_df.groupBy(
            "topic", period_index("broker_time", max_silence).alias("period")
        )
        new_intervals = buckets.agg(F.min("broker_time"), F.max("broker_time")).drop(
            "period"
        )
        intervals_table.recover()
        with cached(new_intervals):
            if not new_intervals.isEmpty():
                intervals_table.rewrite(
                    [()],
                    lambda df: incidents.merge_intervals(
                        df.union(new_intervals), "topic", max_silence
                    ),
                )
        now = as_of or datetime.now(UTC)
        lake.feed_silences.overwrite(
            incidents.find_feed_silences(intervals_table.read(), now, max_silence)
        )
        if after_batch:
            after_batch(now)

    return start(
        messages.writeStream.foreachBatch(process_batch),
        lake,
        intervals_table.name,
        config,
    )


def start_incidents(
    lake: Lakehouse,
    broker: Broker,
    call_log: Table,
    config: Streaming,
    alert_config: Alerts = Alerts(),
    as_of: datetime | None = None,
) -> list[StreamingQuery]:
    """Start the call health and feed silence queries. Each refreshes its `incidents` partitions."""
    write_lock = Lock()

    def overwrite_incidents(kinds, incidents_df: DataFrame) -> None:
        with write_lock:
            lake.incidents.rewrite([(kind,) for kind in kinds], lambda _: incidents_df)

    def refresh_call_incidents() -> None:
        overwrite_incidents(
            incidents.CALL_INCIDENT_ALERT_COLUMNS,
            incidents.detect_call_incidents(lake.call_health.read()),
        )

    def refresh_lag_incidents(now: datetime) -> None:
        lag_incidents = incidents.detect_lag_incidents(
            lake.feed_silences.read(), now, alert_config
        )
        overwrite_incidents([incidents.LAG_INCIDENT], lag_incidents)

    return [
        start_call_health(lake, call_log, config, alert_config, refresh_call_incidents),
        start_feed_silences(
            lake, broker, config, alert_config, as_of, refresh_lag_incidents
        ),
    ]


def _with_watermark(df: DataFrame, time_column: str, config: Streaming) -> DataFrame:
    if not config.lateness_days:
        return df
    return df.withWatermark(time_column, f"{config.lateness_days} days")


def _with_heartbeat(messages: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even if no messages arrived. Adds no rows."""
    heartbeat_df = messages.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    return messages.union(
        heartbeat_df.filter("value < 0").selectExpr("NULL", "timestamp")
    )


def _start_upsert_stream(
    lake: Lakehouse,
    table: Table,
    windowed_df: DataFrame,
    key: list[str],
    config: Streaming,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    output_df = windowed_df.withColumns(month_columns("window_start"))
    writer = build_upsert_writer(output_df, table, [*key, "window_start"], after_batch)
    return start_stateful_stream(writer, lake, table.name, config, STATE_PARTITIONS)
