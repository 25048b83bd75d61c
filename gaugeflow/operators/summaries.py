"""Small pre-aggregated tables for consumers who do not query the star schema directly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from gaugeflow.functions.numbers import percentage
from gaugeflow.functions.times import date_from_key
from gaugeflow.operators.star import StarSchema


def region_day_summary(daily_summary: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Return the reading-weighted mean level, max level and high-risk count per region and day."""
    return (
        daily_summary.join(dim_stations, "station_key")
        .groupBy("region", date_from_key(col("time_key")).alias("full_date"))
        .agg(
            _weighted_mean("avg_water_level").alias("avg_level"),
            F.max("max_water_level").alias("max_level"),
            F.sum("high_risk_readings").alias("risk_events"),
        )
    )


def station_summaries(star: StarSchema) -> DataFrame:
    """Return one row per reporting station with its date range, level stats and flood totals."""
    reading_date = date_from_key(col("time_key"))
    reading_stats = (
        star["fact_daily_summary"]
        .groupBy("station_key")
        .agg(
            F.min(reading_date).alias("first_date"),
            F.max(reading_date).alias("last_date"),
            count("*").alias("days_reported"),
            F.sum("reading_count").alias("reading_count"),
            F.min("min_water_level").alias("min_level"),
            _weighted_mean("avg_water_level").alias("avg_level"),
            F.max("max_water_level").alias("max_level"),
            F.sum("high_risk_readings").alias("high_risk_readings"),
        )
    )
    flood_stats = (
        star["fact_flood_events"]
        .groupBy("station_key")
        .agg(
            count("*").alias("flood_event_count"),
            F.sum("event_duration_hours").alias("flood_hours"),
        )
    )
    return (
        star["dim_stations"]
        .select("station_key", "station_name", "river_name", "region")
        .join(reading_stats, "station_key")
        .join(flood_stats, "station_key", "left")
        .fillna(0, ["flood_event_count", "flood_hours"])
    )


def risk_metrics(star: StarSchema) -> DataFrame:
    """Return at-risk station count, high-risk rate and mean risk score per region and month."""
    reading_count = F.sum("reading_count")
    high_risk_count = F.sum("high_risk_readings")
    monthly_station_stats = (
        star["fact_daily_summary"]
        .groupBy("station_key", "year", "month")
        .agg(
            reading_count.alias("reading_count"),
            high_risk_count.alias("high_risk_readings"),
            _weighted_mean("avg_risk_score").alias("avg_risk_score"),
        )
    )
    return (
        monthly_station_stats.join(star["dim_stations"], "station_key")
        .groupBy("region", "year", "month")
        .agg(
            count("*").alias("stations_reporting"),
            count_if(col("high_risk_readings") > 0).alias("stations_at_risk"),
            reading_count.alias("reading_count"),
            percentage(high_risk_count, reading_count).alias("high_risk_percentage"),
            _weighted_mean("avg_risk_score").alias("avg_risk_score"),
        )
    )


def _weighted_mean(mean_col: str) -> Column:
    """Return an aggregate that averages `mean_col` weighted by `reading_count`, ignoring nulls."""
    weight = when(isnotnull(mean_col), col("reading_count"))
    return F.sum(col(mean_col) * weight) / F.sum(weight)
