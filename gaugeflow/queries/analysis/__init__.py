"""Analytics and machine learning queries: water levels, warnings, forecasts and geospatial analysis."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeflow.functions.times import (
    DAY,
    may_be_on_or_after,
    may_be_on_or_before,
    start_of_day,
)
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import (
    facts,
    history,
    hotspots,
    lookups,
    polygons,
    statistics,
)
from gaugeflow.operators.entities import FLOOD_AREAS, READINGS, STATIONS, WARNINGS
from gaugeflow.operators.models import LOOKBACK
from gaugeflow.operators.travel_times import travel_times
from gaugeflow.plans import training
from gaugeflow.queries.feeds import ITEMS_END_DATE, Feeds
from gaugeflow.session import run_concurrently
from gaugeflow.sources.scratch import materialize

# Models are trained on data before this timestamp and evaluated on data at or after it.
TRAINING_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)


def warning_lifecycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each warning's start time, peak severity, escalation speed and end time."""
    return history.warning_lifecycles(Feeds(spark, folder).items(WARNINGS))


def level_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save the next-level forecast model and return its predictions from the cutoff on."""
    items = Feeds(spark, folder).items(READINGS)
    raw_timestamp = col("date_time")
    cutoff_date = cutoff.astimezone(UTC).date()
    training_readings = READINGS.current(
        items.filter(may_be_on_or_before(raw_timestamp, cutoff_date))
    )
    scoring_readings = READINGS.current(
        items.filter(may_be_on_or_after(raw_timestamp, cutoff_date - LOOKBACK))
    )
    return training.train_forecast(
        Lakehouse.scratch(spark), training_readings, cutoff, scoring_readings
    )


def flood_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Write six-hour-ahead level projections, using a separate model for each station."""
    projections = statistics.project_hourly_levels(
        Feeds(spark, folder).silver(READINGS)
    )
    return Lakehouse.scratch(spark).flood_predictions.overwrite(projections)


def station_level_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the low, median and high water level percentiles for each station."""
    return statistics.level_percentiles(Feeds(spark, folder).silver(READINGS))


def river_travel_times(
    spark: SparkSession, folder: str, max_lag_hours: int = 12
) -> DataFrame:
    """Return the lead or lag in hours between each pair of gauges on the same river."""
    feeds = Feeds(spark, folder)
    return travel_times(feeds.silver(READINGS), feeds.silver(STATIONS), max_lag_hours)


def stations_in_flood_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stations inside each flood area's boundary."""
    feeds = Feeds(spark, folder)
    return polygons.stations_in_areas(feeds.silver(STATIONS), feeds.silver(FLOOD_AREAS))


def flood_hotspot_clusters(
    spark: SparkSession, folder: str, link_km: float = 5.0
) -> DataFrame:
    """Cluster stations with high water levels on the same day into connected hotspots."""
    feeds = Feeds(spark, folder)
    return hotspots.find_hotspots(
        feeds.star()["fact_water_levels"], feeds.scales(), link_km
    )
