"""Build the date and station dimensions of the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    dayofmonth,
    explode,
    get,
    lit,
    month,
    quarter,
    sequence,
    when,
    year,
)

from gaugeflow import schemas
from gaugeflow.functions.times import date_key, is_weekend, season, utc_date

UNKNOWN = "UNKNOWN"


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build the date dimension from `start_date` to `end_date`, inclusive."""
    return _build_calendar(
        spark.range(1).select(
            lit(start_date).alias("first"), lit(end_date).alias("last")
        )
    )


def build_date_dimension_from_readings(
    readings: DataFrame, existing_dimension: DataFrame | None = None
) -> DataFrame:
    """Build a contiguous date dimension covering all readings and any `existing_dimension`."""
    dates = readings.select(utc_date("reading_datetime").alias("full_date"))
    if existing_dimension is not None:
        dates = dates.union(existing_dimension.select("full_date"))
    return _build_calendar(
        dates.agg(F.min("full_date").alias("first"), F.max("full_date").alias("last"))
    )


def select_station_scales(stations: DataFrame) -> DataFrame:
    """Add `station_key` to silver stations, providing all station columns the fact tables need."""
    return stations.withColumn("station_key", col("station_id"))


def build_station_dimension(
    stations: DataFrame, catchment_regions: DataFrame
) -> DataFrame:
    """Build the station dimension from silver, with region, type, level scale and risk category.

    The flood risk category compares the station's record level with its typical high level.
    """
    typical_high = col("typical_high")
    record_high = col("max_on_record_value")
    risk_category = (
        when(record_high.isNull(), UNKNOWN)
        .when(record_high >= 3 * typical_high, "HIGH")
        .when(record_high >= 2 * typical_high, "MEDIUM")
        .otherwise("LOW")
    )
    known_types = F.filter(
        "station_types", lambda station_type: station_type.isin(*schemas.STATION_TYPES)
    )
    stations_with_region = select_station_scales(stations).join(
        catchment_regions, "catchment_name", "left"
    )
    return stations_with_region.select(
        "station_key",
        "station_id",
        "station_name",
        "latitude",
        "longitude",
        "river_name",
        "town",
        coalesce("region_name", lit(UNKNOWN)).alias("region"),
        get(known_types, 0).alias("station_type"),
        risk_category.alias("flood_risk_category"),
        "typical_low",
        "typical_high",
        "max_on_record_value",
    )


def _build_calendar(date_bounds: DataFrame) -> DataFrame:
    day = col("full_date")
    exploded_dates = explode(sequence("first", "last")).alias("full_date")
    dates = date_bounds.filter("first <= last").select(exploded_dates)
    return dates.select(
        date_key(day).alias("time_key"),
        day,
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        quarter(day).alias("quarter"),
        date_format(day, "MMMM").alias("month_name"),
        date_format(day, "EEEE").alias("day_name"),
        is_weekend(day).alias("is_weekend"),
        season(month(day)).alias("season"),
    )
