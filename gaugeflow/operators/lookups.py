"""Queries that mirror the source API's endpoints over all ingested data."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, broadcast, col, desc, max_by, struct

from gaugeflow import schemas
from gaugeflow.functions.times import in_date_range
from gaugeflow.operators.entities import READINGS, STATIONS, WARNINGS, Entity
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.series import latest_per_key
from gaugeflow.schemas import READING_COLUMNS

STATION_COLUMNS = (
    "station_id",
    "station_name",
    "river_name",
    "town",
    "latitude",
    "longitude",
)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return each station's latest reading from silver rows or valid records with duplicates."""
    latest = latest_per_key(
        readings, ["station_id"], ["reading_datetime", *READINGS.version]
    )
    return latest.select(*READING_COLUMNS)


def readings_in_range(
    readings: DataFrame, start_date: date, end_date: date, station_id: str | None = None
) -> DataFrame:
    """Return the readings measured in an inclusive date range, newest first."""
    filtered = readings.filter(
        in_date_range(col("reading_datetime"), start_date, end_date)
    )
    if station_id is not None:
        filtered = filtered.filter(col("station_id") == station_id)
    return filtered.select(*READING_COLUMNS).orderBy(
        desc("reading_datetime"), "station_id"
    )


def get_snapshot_as_of(entity: Entity, items: DataFrame, as_of: datetime) -> DataFrame:
    """Build a point-in-time snapshot of an entity's silver table from items delivered by `as_of`."""
    return entity.current(items.filter(col("kafka_timestamp") <= as_of))


def enrich_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Join current station attributes onto readings, leaving them null for unknown stations."""
    return lookup_join(
        readings.select(*READING_COLUMNS),
        stations.select(*STATION_COLUMNS),
        key=["station_id"],
        spread_by=["reading_datetime"],
        how="left",
    )


def stations_by_type(
    stations: DataFrame, station_type: str | None = None, limit: int | None = None
) -> DataFrame:
    """Return stations ordered by id, optionally filtered by type and capped at `limit` rows."""
    if station_type is not None:
        stations = stations.filter(array_contains("station_types", station_type))
    ordered = stations.select(*STATION_COLUMNS).orderBy("station_id")
    return ordered if limit is None else ordered.limit(limit)


def sample_history(
    readings: DataFrame,
    station_items: DataFrame,
    as_of: date,
    lookback_days: int = 30,
    sample_size: int = 3,
    station_type: str = "SingleLevel",
) -> DataFrame:
    """Return recent readings for the first `sample_size` stations of a type, in delivery order.

    Records with a null or duplicate station id still count towards the sample size.
    """
    sample = (
        STATIONS.clean(station_items)
        .filter(array_contains("station_types", station_type))
        .select("station_id", *schemas.DELIVERY_ORDER)
        .distinct()
        .orderBy(*schemas.DELIVERY_ORDER)
        .limit(sample_size)
    )
    is_recent = in_date_range(
        col("reading_datetime"), as_of - timedelta(lookback_days), as_of
    )
    history = readings.filter(is_recent).join(
        broadcast(sample), "station_id", "left_semi"
    )
    return history.select(*READING_COLUMNS)


def get_active_warnings(
    warning_items: DataFrame, as_of: datetime, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return the warnings that are active at `as_of`.

    A warning ends when its latest version no longer has a warning severity, so this reads all
    deliveries rather than silver. The feed lists only current warnings, so one that has not
    been delivered for `max_age` is treated as expired.
    """
    columns = (
        "severity",
        "description",
        "area_id",
        "time_raised",
        "time_message_changed",
    )
    return (
        WARNINGS.clean(warning_items)
        .filter((col("kafka_timestamp") <= as_of) & col("flood_id").isNotNull())
        .groupBy("flood_id")
        .agg(
            max_by(struct(*columns), struct(*WARNINGS.version)).alias("newest"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
        .select("flood_id", "newest.*", "last_seen")
        .filter(col("severity").isin(*schemas.SEVERITIES))
        .filter(col("last_seen") >= as_of - max_age)
    )
