"""Dashboard chart queries over the star schema. None of them scans the largest fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_distinct,
    desc,
    floor,
    try_divide,
    when,
)

from gaugeflow.functions.numbers import total
from gaugeflow.functions.times import DateRange, season
from gaugeflow.operators.star import StarSchema
from gaugeflow.operators.views import (
    DAILY_TRENDS,
    REGIONAL_ANALYSIS,
    STATION_PERFORMANCE,
)

STATION_GROUP_COLUMNS = ("station_name", "river_name", "region", "flood_risk_category")


def total_stations(star: StarSchema) -> DataFrame:
    """Count the distinct stations in the station dimension."""
    return star["dim_stations"].agg(
        count_distinct("station_key").alias("total_stations")
    )


def top_stations(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the stations with the most high-risk readings, grouped by name rather than key."""
    return top_stations_from_performance(star.view(STATION_PERFORMANCE), count)


def top_stations_from_performance(performance: DataFrame, count: int = 10) -> DataFrame:
    """Return the rows of the station performance view with the most high-risk readings."""
    return (
        performance.select(
            *STATION_GROUP_COLUMNS,
            "total_readings",
            "avg_water_level",
            "high_risk_events"
        )
        .orderBy(desc("high_risk_events"), *map(asc_nulls_last, STATION_GROUP_COLUMNS))
        .limit(count)
    )


def top_risk_stations(star: StarSchema, count: int = 20) -> DataFrame:
    """Return the top individual stations by high-risk reading count, with their mean risk score."""
    return (
        _join_station_totals(star)
        .select(
            "station_key",
            "station_name",
            "river_name",
            "town",
            "flood_risk_category",
            "high_risk_events",
            try_divide("score_total", "scores").alias("avg_risk_score"),
        )
        .orderBy(desc("high_risk_events"), "station_key")
        .limit(count)
    )


def station_map(star: StarSchema) -> DataFrame:
    """Return coordinates, risk category and high-risk reading count for stations with readings."""
    return _join_station_totals(star).select(
        "station_key",
        "station_name",
        "latitude",
        "longitude",
        "flood_risk_category",
        "high_risk_events",
    )


def station_grid(star: StarSchema, cell_degrees: float = 0.25) -> DataFrame:
    """Aggregate station counts, reading counts and risk metrics by latitude/longitude grid cell."""
    return (
        _join_station_totals(star, how="left")
        .groupBy(
            floor(col("latitude") / cell_degrees).cast("int").alias("cell_lat"),
            floor(col("longitude") / cell_degrees).cast("int").alias("cell_lon"),
        )
        .agg(
            F.count("*").alias("station_count"),
            total("reading_count").alias("reading_count"),
            total("high_risk_events").alias("high_risk_events"),
            try_divide(F.sum("score_total"), F.sum("scores")).alias("avg_risk_score"),
        )
    )


def regional_ranking(star: StarSchema) -> DataFrame:
    """Return station, level and flood event metrics per region, most high-risk readings first."""
    return star.view(REGIONAL_ANALYSIS).orderBy(desc("total_high_risk_events"))


def risk_by_region(star: StarSchema) -> DataFrame:
    """Count high-risk readings per region, in descending order."""
    risk_events = F.sum("high_risk_events").alias("risk_events")
    return (
        _join_station_totals(star)
        .groupBy("region")
        .agg(risk_events)
        .orderBy(desc("risk_events"))
    )


def regional_daily_trends(star: StarSchema, year: int) -> DataFrame:
    """Aggregate readings, mean level and risk by region and day, weighting stations equally."""
    return (
        star.view(DAILY_TRENDS)
        .filter(col("year") == year)
        .groupBy("full_date", "season", "region")
        .agg(
            F.sum("reading_count").alias("total_readings"),
            avg("avg_water_level").alias("avg_level"),
            F.sum("high_risk_readings").alias("risk_events"),
        )
        .orderBy("full_date")
    )


def daily_level_trend(star: StarSchema, year: int) -> DataFrame:
    """Compute the network-wide mean water level per day, weighting stations equally."""
    return (
        star.view(DAILY_TRENDS)
        .filter(col("year") == year)
        .groupBy("full_date")
        .agg(avg("avg_water_level").alias("avg_level"))
        .orderBy("full_date")
    )


def risk_heatmap(star: StarSchema) -> DataFrame:
    """Count high-risk readings by region and season, in long format."""
    return (
        star["fact_daily_summary"]
        .groupBy("station_key", season(col("month")).alias("season"))
        .agg(F.sum("high_risk_readings").alias("risk_events"))
        .join(star["dim_stations"], "station_key")
        .groupBy("region", "season")
        .agg(F.sum("risk_events").alias("risk_events"))
    )


def filtered_trends(
    star: StarSchema,
    date_range: DateRange | None = None,
    regions: Sequence[str] | None = None,
    station_types: Sequence[str] | None = None,
    risk_categories: Sequence[str] | None = None,
) -> DataFrame:
    """Return the station-days matching all filters. Filters set to None are ignored."""
    attributes = star["dim_stations"].select(
        "station_key", "station_type", "flood_risk_category"
    )
    trends = star.view(DAILY_TRENDS).join(attributes, "station_key")
    if date_range is not None:
        start_date, end_date = date_range
        trends = trends.filter(col("full_date").between(start_date, end_date))
        trends = trends.filter(col("year").between(start_date.year, end_date.year))
    filters = {
        "region": regions,
        "station_type": station_types,
        "flood_risk_category": risk_categories,
    }
    for column, allowed_values in filters.items():
        if allowed_values is not None:
            trends = trends.filter(col(column).isin(list(allowed_values)))
    measures = ("reading_count", "avg_water_level", "high_risk_readings")
    return trends.select("station_key", "full_date", *filters, *measures)


def flood_event_stats(star: StarSchema) -> DataFrame:
    """Compute flood event count, mean duration and mean peak level per station and severity."""
    return (
        star["fact_flood_events"]
        .groupBy("station_key", "event_severity")
        .agg(
            F.count("*").alias("event_count"),
            avg("event_duration_hours").alias("avg_duration"),
            avg("peak_water_level").alias("avg_peak_level"),
        )
        .orderBy(desc("event_count"))
    )


def event_duration_histogram(star: StarSchema) -> DataFrame:
    """Count flood events by exact duration, without binning."""
    frequency = F.count("*").alias("frequency")
    return star["fact_flood_events"].groupBy("event_duration_hours").agg(frequency)


def event_severity_counts(star: StarSchema) -> DataFrame:
    """Count flood events by severity."""
    event_count = F.count("*").alias("event_count")
    return star["fact_flood_events"].groupBy("event_severity").agg(event_count)


def _join_station_totals(star: StarSchema, how: str = "inner") -> DataFrame:
    reading_count = col("reading_count")
    avg_score = col("avg_risk_score")
    totals = (
        star["fact_daily_summary"]
        .groupBy("station_key")
        .agg(
            F.sum(reading_count).alias("reading_count"),
            F.sum("high_risk_readings").alias("high_risk_events"),
            F.sum(reading_count * avg_score).alias("score_total"),
            F.sum(when(avg_score.isNotNull(), reading_count)).alias("scores"),
        )
    )
    return star["dim_stations"].join(totals, "station_key", how)
