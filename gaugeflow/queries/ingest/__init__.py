"""Ingestion queries: fetching, publishing, parsing and archiving the raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow import schemas
from gaugeflow.config import FEEDS, Service
from gaugeflow.functions.times import DAY, SECOND, DateRange, start_of_day
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import payloads
from gaugeflow.operators.entities import READINGS, STATIONS, WARNINGS
from gaugeflow.queries.feeds import CALL_DATES, ITEMS_END_DATE, Feeds
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.sources.brokers import FolderBroker
from gaugeflow.sources.scratch import materialize

# Flood areas rarely change, so they are excluded from the replayed schedule.
SCHEDULE = Service(
    feeds=tuple(feed for feed in FEEDS if feed.topic != schemas.AREAS_TOPIC)
)


def message_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse reading messages into one typed row per item with lineage, including invalid items."""
    items = READINGS.items(Feeds(spark, folder).bronze())
    lineage_columns = (
        "kafka_topic",
        "kafka_partition",
        "kafka_offset",
        "item_pos",
        "kafka_timestamp",
    )
    return READINGS.clean(items).select(*lineage_columns, *READING_COLUMNS)
