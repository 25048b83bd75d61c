"""Monitoring queries for feed freshness, completeness and ingestion lag."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas
from gaugeflow.functions.times import start_of_day
from gaugeflow.operators import completeness, monitoring, payloads
from gaugeflow.operators.entities import ENTITIES, READINGS, STATIONS
from gaugeflow.queries.feeds import (
    ITEM_TABLES,
    ITEMS_END_DATE,
    MESSAGES_END_DATE,
    Feeds,
)


def station_freshness(
    spark: SparkSession, folder: str, as_of: datetime = start_of_day(ITEMS_END_DATE)
) -> DataFrame:
    """Identify stations whose readings are stale."""
    feeds = Feeds(spark, folder)
    return monitoring.station_freshness(
        feeds.valid(READINGS), feeds.silver(STATIONS), as_of
    )


def volume_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Check hourly bronze and daily silver record counts against their minimum thresholds."""
    feeds = Feeds(spark, folder)
    bronze = payloads.filter_by_topics(feeds.bronze(), schemas.TOPICS)
    return monitoring.volume_by_period(bronze, feeds.silver(READINGS))


def payload_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records in response payloads per topic and day."""
    return monitoring.payload_item_counts(Feeds(spark, folder).bronze())


def topic_offset_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return message counts, missing offsets and ingestion lag per topic partition."""
    feeds = Feeds(spark, folder)
    return monitoring.offset_lag(feeds.broker().read(), map(feeds.items, ENTITIES))


def table_load_activity(
    spark: SparkSession, folder: str, as_of: date = ITEMS_END_DATE
) -> DataFrame:
    """Return each landing table's last update time, size and count of recently loaded rows."""
    feeds = Feeds(spark, folder)
    load_times = {
        name: feeds.read(name).select("kafka_timestamp")
        for name in ITEM_TABLES.values()
    }
    return monitoring.load_activity(load_times, as_of)


def recent_quality_results(
    spark: SparkSession, folder: str, as_of: date = MESSAGES_END_DATE
) -> DataFrame:
    """Return the quality check results from the last seven days, newest first."""
    return monitoring.recent_check_results(
        Feeds(spark, folder).read("check_log"), as_of
    )


def quality_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each table's daily check pass rate with the 99% target."""
    return monitoring.pass_rates(Feeds(spark, folder).read("check_log"))


def delivery_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return percentiles of the latency from event time to the broker, per topic and month."""
    return monitoring.delivery_delays(
        READINGS.clean(Feeds(spark, folder).items(READINGS))
    )


def daily_station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct reporting stations per day and trailing 30-day window."""
    return monitoring.daily_station_coverage(Feeds(spark, folder).valid(READINGS))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each station's time series and count the missing readings per gap."""
    feeds = Feeds(spark, folder)
    return completeness.reading_gaps(feeds.silver(READINGS), feeds.silver(STATIONS))


def daily_completeness(
    spark: SparkSession, folder: str, as_of: date = ITEMS_END_DATE
) -> DataFrame:
    """Compare the daily share of stations with complete readings against the 95% target."""
    feeds = Feeds(spark, folder)
    return completeness.daily_completeness(
        feeds.silver(READINGS), feeds.silver(STATIONS), as_of
    )


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize API retries, failures, response times and the last success per feed and day."""
    return monitoring.feed_health(Feeds(spark, folder).read("api_calls"))
