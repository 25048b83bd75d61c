"""Dashboard queries computed directly from the landed feeds, without writing any tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.times import DateRange
from gaugeflow.operators import dashboards
from gaugeflow.queries.feeds import Feeds


def total_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total number of stations."""
    return dashboards.total_stations(Feeds(spark, folder).star())


def top_stations(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the named stations with the most high-risk readings."""
    return dashboards.top_stations(Feeds(spark, folder).star(), count)


def top_risk_stations(spark: SparkSession, folder: str, count: int = 20) -> DataFrame:
    """Return the individual stations with the most high-risk readings, with town and mean risk score."""
    return dashboards.top_risk_stations(Feeds(spark, folder).star(), count)


def station_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reporting station's location, risk category and high-risk reading count."""
    return dashboards.station_map(Feeds(spark, folder).star())


def station_grid_summary(
    spark: SparkSession, folder: str, cell_degrees: float = 0.25
) -> DataFrame:
    """Aggregate stations and their risk by latitude/longitude grid cell."""
    return dashboards.station_grid(Feeds(spark, folder).star(), cell_degrees)


def risk_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Count high-risk readings per region, in descending order."""
    return dashboards.risk_by_region(Feeds(spark, folder).star())


def risk_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Count high-risk readings by region and season."""
    return dashboards.risk_heatmap(Feeds(spark, folder).star())


def regional_daily_trends(
    spark: SparkSession, folder: str, year: int = 2025
) -> DataFrame:
    """Return the reading count, mean level and risk per region and day for the given year."""
    return dashboards.regional_daily_trends(
        Feeds(spark, folder, _year_date_range(year)).star(), year
    )


def daily_level_trend(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Return the network-wide daily mean level for the given year."""
    return dashboards.daily_level_trend(
        Feeds(spark, folder, _year_date_range(year)).star(), year
    )


def filtered_dashboard(
    spark: SparkSession,
    folder: str,
    dates: DateRange | None = (date(2025, 1, 1), date(2025, 6, 30)),
    regions: Sequence[str] | None = ("North Velmark", "South Velmark"),
    station_types: Sequence[str] | None = ("SingleLevel",),
    risk_categories: Sequence[str] | None = ("HIGH", "MEDIUM"),
) -> DataFrame:
    """Return daily station rows matching the four dashboard filters. Pass None to disable a filter."""
    star = Feeds(spark, folder, dates).star()
    return dashboards.filtered_trends(
        star, dates, regions, station_types, risk_categories
    )


def flood_event_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate flood events by station and severity."""
    return dashboards.flood_event_stats(Feeds(spark, folder).star())


def event_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count flood events by duration."""
    return dashboards.event_duration_histogram(Feeds(spark, folder).star())


def event_severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count flood events by severity."""
    return dashboards.event_severity_counts(Feeds(spark, folder).star())


def _year_date_range(year: int) -> DateRange:
    return date(year, 1, 1), date(year, 12, 31)
