"""Convert archived readings to bronze items so silver processes them like live readings.

Archived readings never passed through Kafka, so their lineage columns are derived from the rows
themselves. These are deterministic, and any later delivery supersedes the archived reading.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds, xxhash64

from gaugeflow.functions.times import format_instant


def database_items(legacy_readings: DataFrame) -> DataFrame:
    """Convert legacy database rows to bronze items. Later entries supersede earlier duplicates."""
    entered_at = coalesce("entered_at", "reading_datetime", timestamp_seconds(lit(0)))
    return _to_bronze_items(
        legacy_readings, "database", entered_at, offset=col("reading_id")
    )


def csv_items(csv_readings: DataFrame) -> DataFrame:
    """Convert CSV rows to bronze items. Files are unordered, so a hash is the dedup tiebreaker."""
    offset = xxhash64("station_id", "reading_datetime", "water_level")
    return _to_bronze_items(csv_readings, "csv", col("reading_datetime"), offset)


def _to_bronze_items(
    readings: DataFrame, source: str, delivered_at: Column, offset: Column
) -> DataFrame:
    return readings.select(
        lit(source).alias("kafka_topic"),
        lit(0).alias("kafka_partition"),
        offset.alias("kafka_offset"),
        delivered_at.alias("kafka_timestamp"),
        lit(0).alias("item_pos"),
        col("station_id").alias("station_uri"),
        lit(None).cast("string").alias("measure_uri"),
        format_instant("reading_datetime").alias("date_time"),
        col("water_level").alias("level_value"),
    )
