"""Silver layer queries: cleaned entities, features and lookups."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeflow.functions.times import DAY, start_of_day
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import features, history, lookups
from gaugeflow.operators.entities import (
    FLOOD_AREAS,
    READINGS,
    STATIONS,
    WARNINGS,
    Entity,
)
from gaugeflow.plans import silver
from gaugeflow.queries.feeds import ITEMS_END_DATE, Feeds
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.sources.tables import MONTH_PARTITION_COLUMNS
from gaugeflow.streaming.bronze import land_available


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the messages, build silver and return the row count reconciliation per table."""
    lake = Lakehouse.scratch(spark)
    land_available(lake, Feeds(spark, folder).broker())
    silver.build_silver(lake)
    return silver.reconcile_row_counts(lake)


def silver_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write one valid reading per station and timestamp, quarantining invalid records."""
    return _stored(spark, folder, READINGS).select(
        *READING_COLUMNS, *MONTH_PARTITION_COLUMNS
    )


def silver_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest cleaned record for each station, quarantining invalid records."""
    stations = _stored(spark, folder, STATIONS)
    return stations.select("station_id", *STATIONS.attributes, "processed_at")


def silver_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest flattened record for each warning, quarantining invalid records."""
    return _stored(spark, folder, WARNINGS).select("flood_id", *WARNINGS.attributes)


def silver_flood_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest record for each flood area, quarantining records without an ID."""
    return _stored(spark, folder, FLOOD_AREAS).select(
        "area_id", *FLOOD_AREAS.attributes
    )


def measure_series(spark: SparkSession, folder: str) -> DataFrame:
    """Write one time series per station and measure, with its changes, period and unit."""
    feeds = Feeds(spark, folder)
    lake = Lakehouse.scratch(spark)
    series_df = silver.write_measure_series(
        lake, feeds.items(READINGS), feeds.silver(STATIONS)
    )
    return series_df.drop(*MONTH_PARTITION_COLUMNS)


def quarantined_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the readings and return the quarantined rows with all their rule violations."""
    lake = Lakehouse.scratch(spark)
    silver.validate_and_quarantine(lake, READINGS, Feeds(spark, folder).items(READINGS))
    return (
        lake.quarantine(READINGS)
        .read()
        .drop("kafka_timestamp", "measure_uri", *MONTH_PARTITION_COLUMNS)
    )


def ml_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write and register per-reading features: level change, centred statistics, calendar fields."""
    readings = Feeds(spark, folder).silver(READINGS)
    return silver.write_features(Lakehouse.scratch(spark), readings).drop(
        *MONTH_PARTITION_COLUMNS
    )


def trailing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics over a trailing three-hour window ending at each reading."""
    return features.trailing_features(Feeds(spark, folder).silver(READINGS))


def hourly_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each station's level on the hour, interpolating gaps of up to six hours."""
    return features.hourly_levels(Feeds(spark, folder).silver(READINGS))


def enriched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all cleaned readings, enriched with station attributes where available."""
    feeds = Feeds(spark, folder)
    return lookups.enrich_readings(feeds.silver(READINGS), feeds.silver(STATIONS))


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid reading for each station."""
    return lookups.latest_readings(Feeds(spark, folder).valid(READINGS))


def readings_in_range(
    spark: SparkSession,
    folder: str,
    first: date = date(2025, 11, 15),
    last: date = date(2025, 12, 15),
    station_id: str | None = None,
) -> DataFrame:
    """Return the cleaned readings in a date range, newest first."""
    readings = Feeds(spark, folder, (first, last)).silver(READINGS)
    return lookups.readings_in_range(readings, first, last, station_id)


def readings_as_of(
    spark: SparkSession,
    folder: str,
    as_of: datetime = datetime(2025, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time snapshot of the cleaned readings known at `as_of`."""
    snapshot_df = lookups.get_snapshot_as_of(
        READINGS, Feeds(spark, folder).items(READINGS), as_of
    )
    return snapshot_df.select(
        *READING_COLUMNS, col("kafka_timestamp").alias("delivered_at")
    )


def reading_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings whose level was revised by a later message."""
    return history.reading_revisions(Feeds(spark, folder).items(READINGS))


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each station's attributes and scale, with its validity period."""
    return history.station_history(Feeds(spark, folder).items(STATIONS))


def stations_by_type(
    spark: SparkSession,
    folder: str,
    station_type: str | None = "SingleLevel",
    limit: int = 500,
) -> DataFrame:
    """Return the first `limit` stations of the given type, ordered by ID."""
    return lookups.stations_by_type(
        Feeds(spark, folder).silver(STATIONS), station_type, limit
    )


def sample_station_history(
    spark: SparkSession,
    folder: str,
    as_of: date = ITEMS_END_DATE,
    days: int = 30,
    count: int = 3,
) -> DataFrame:
    """Return the last `days` days of readings for the feed's first `count` river-level stations."""
    feeds = Feeds(spark, folder, (as_of - days * DAY, as_of))
    return lookups.sample_history(
        feeds.silver(READINGS), feeds.items(STATIONS), as_of, days, count
    )


def active_warnings(
    spark: SparkSession, folder: str, as_of: datetime = start_of_day(ITEMS_END_DATE)
) -> DataFrame:
    """Return the flood warnings active at `as_of`."""
    return lookups.get_active_warnings(Feeds(spark, folder).items(WARNINGS), as_of)


def _stored(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    return silver.store_entity(
        Lakehouse.scratch(spark), entity, Feeds(spark, folder).items(entity)
    )
