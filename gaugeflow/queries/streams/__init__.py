"""Streaming jobs, each run until all recorded messages have been processed."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from gaugeflow.config import Alerts
from gaugeflow.functions.times import start_of_day
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators.entities import READINGS, STATIONS
from gaugeflow.operators.payloads import MESSAGE_LINEAGE_COLUMNS
from gaugeflow.plans import silver, training
from gaugeflow.queries.analysis import TRAINING_CUTOFF
from gaugeflow.queries.feeds import ITEMS_END_DATE, MESSAGES_END_DATE, Feeds
from gaugeflow.schemas import READING_COLUMNS, WARNINGS_TOPIC
from gaugeflow.sources.brokers import Broker, replay
from gaugeflow.sources.tables import MONTH_PARTITION_COLUMNS
from gaugeflow.streaming import bronze, metrics, readings
from gaugeflow.streaming.runner import CATCH_UP, await_all

# Number of replay batches for jobs that depend on state from earlier batches.
REPLAY_STEPS = 3


def topics_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all five topics and return the union of the bronze tables."""
    lake = Lakehouse.scratch(spark)
    bronze.land_available(lake, Feeds(spark, folder).broker())
    return lake.read_bronze()


def parsed_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse warnings during ingestion and return each stored response's publisher and severities."""
    lake = Lakehouse.scratch(spark)
    broker = Feeds(spark, folder).broker()
    bronze.start_parsed_ingest(
        lake, broker, CATCH_UP, WARNINGS_TOPIC
    ).awaitTermination()
    parsed_df = lake.parsed_bronze(WARNINGS_TOPIC).read()
    return parsed_df.select(
        *MESSAGE_LINEAGE_COLUMNS,
        "data.meta.publisher",
        array_size("data.items.severity").alias("item_count"),
        col("data.items.severity").alias("severities"),
        "ingestion_time",
        "date_str",
    )


def stream_progress_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topics in micro-batches and return their throughput and liveness metrics."""
    lake = Lakehouse.scratch(spark)
    for broker in _replay_messages(lake, Feeds(spark, folder).broker().read()):
        bronze.BronzeIngest(lake, broker, CATCH_UP).run()
    return bronze.summarize_progress(lake.ingest_progress.read())


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Route unprocessable messages to the dead-letter queue and return them."""
    lake = Lakehouse.scratch(spark)
    bronze.start_routing(
        lake, Feeds(spark, folder).broker(), CATCH_UP
    ).awaitTermination()
    return bronze.read_dead_letters(lake)


def stream_silver_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert reading messages into silver in micro-batches and return the table."""
    lake = Lakehouse.scratch(spark)
    for broker in _replay_messages(
        lake, Feeds(spark, folder).broker().read(READINGS.topics)
    ):
        readings.start_silver_merge(lake, broker, CATCH_UP).awaitTermination()
    return silver.read_confirmed_readings(lake).select(
        *READING_COLUMNS, "kafka_timestamp"
    )


def stream_dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate readings across micro-batches and return the first occurrence of each."""
    lake = Lakehouse.scratch(spark)
    for broker in _replay_messages(
        lake, Feeds(spark, folder).broker().read(READINGS.topics)
    ):
        readings.start_deduplication(lake, broker, CATCH_UP).awaitTermination()
    return lake.first_readings.read().select(
        *READING_COLUMNS, "kafka_topic", "kafka_timestamp"
    )


def stream_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each station's latest reading across micro-batches and return the table."""
    lake = Lakehouse.scratch(spark)
    for broker in _replay_messages(
        lake, Feeds(spark, folder).broker().read(READINGS.topics)
    ):
        readings.start_latest_readings(lake, broker, CATCH_UP).awaitTermination()
    return lake.latest_readings.read()


def stream_level_alerts(
    spark: SparkSession, folder: str, default_threshold: float = 5.0
) -> DataFrame:
    """Monitor live readings and return an alert for each one above its station's threshold."""
    feeds = Feeds(spark, folder)
    lake = Lakehouse.scratch(spark)
    lake.silver(STATIONS).overwrite(feeds.silver(STATIONS))
    query = readings.start_level_alerts(
        lake, feeds.broker(), CATCH_UP, default_threshold
    )
    query.awaitTermination()
    return lake.level_alerts.read().drop("batch_no")


def stream_forecast_scoring(
    spark: SparkSession, folder: str, since: datetime = start_of_day(ITEMS_END_DATE)
) -> DataFrame:
    """Train on ingested readings, score the messages in micro-batches and return the predictions."""
    feeds = Feeds(spark, folder)
    lake = Lakehouse.scratch(spark)
    training.train_forecast(
        lake, lake.silver(READINGS).overwrite(feeds.silver(READINGS)), TRAINING_CUTOFF
    )
    for broker in _replay_messages(lake, feeds.broker().read(READINGS.topics)):
        readings.start_forecast_scoring(
            lake, broker, CATCH_UP, since
        ).awaitTermination()
    return lake.level_predictions.read().drop(*MONTH_PARTITION_COLUMNS)


def stream_ingest_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages and bytes per topic and minute, and return the metrics table."""
    lake = Lakehouse.scratch(spark)
    metrics.start_ingest_rate(
        lake, Feeds(spark, folder).broker(), CATCH_UP
    ).awaitTermination()
    return lake.ingest_rate.read().drop(*MONTH_PARTITION_COLUMNS)


def stream_api_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate API calls over sliding windows and return the metrics table with its alerts."""
    lake = Lakehouse.scratch(spark)
    api_calls = Feeds(spark, folder).table("api_calls")
    metrics.start_call_health(lake, api_calls, CATCH_UP).awaitTermination()
    return lake.call_health.read().drop(*MONTH_PARTITION_COLUMNS)


def stream_feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods of over 30 minutes in which a topic received no messages."""
    lake = Lakehouse.scratch(spark)
    broker = Feeds(spark, folder).broker()
    query = metrics.start_feed_silences(
        lake, broker, CATCH_UP, as_of=start_of_day(MESSAGES_END_DATE)
    )
    query.awaitTermination()
    return lake.feed_silences.read()


def stream_extraction_incidents(
    spark: SparkSession, folder: str, alert_config: Alerts = Alerts()
) -> DataFrame:
    """Detect incidents in API calls and topics: failures, rate limiting and daytime inactivity."""
    feeds = Feeds(spark, folder)
    lake = Lakehouse.scratch(spark)
    sources = (feeds.broker(), feeds.table("api_calls"))
    as_of = start_of_day(MESSAGES_END_DATE)
    await_all(metrics.start_incidents(lake, *sources, CATCH_UP, alert_config, as_of))
    return lake.incidents.read()


def _replay_messages(lake: Lakehouse, messages: DataFrame) -> Iterator[Broker]:
    return replay(messages, f"{lake.root}/topics", REPLAY_STEPS)
