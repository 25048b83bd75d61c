"""Star schema fact tables: scored readings, daily summaries, flood events and current risk."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, current_timestamp, struct, when

from gaugeflow.functions.numbers import clamp, safe_stddev, flag
from gaugeflow.functions.times import (
    HOUR,
    date_key,
    elapsed_time,
    month_columns,
    utc_date,
)
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.series import latest_per_key, find_consecutive_runs

LEVEL_KEY = ("station_key", "reading_datetime")
SCALE_COLUMNS = ("station_key", "typical_low", "typical_high", "max_on_record_value")

# High readings further apart than this belong to different flood events.
MAX_EPISODE_GAP = timedelta(hours=24)


def build_water_level_fact(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Join readings to known stations and derive risk flags and a score from the station's scale.

    The score ranges from 0 at the typical low to 100 at the record high. A station without a scale
    gets no flags and no score.
    """
    joined = lookup_join(
        readings.selectExpr(
            "station_id AS station_key", "reading_datetime", "water_level"
        ),
        stations.select(*SCALE_COLUMNS),
        key=["station_key"],
        spread_by=["reading_datetime"],
        how="inner",
    )
    level = col("water_level")
    low = col("typical_low")
    score = 100 * (level - low) / (col("max_on_record_value") - low)
    return joined.select(
        "station_key",
        date_key(utc_date("reading_datetime")).alias("time_key"),
        "water_level",
        "reading_datetime",
        flag(level > col("typical_high")).alias("is_high_risk"),
        flag(level < low).alias("is_low_risk"),
        clamp(score, 0.0, 100.0).alias("risk_score"),
    ).withColumns(
        {**month_columns("reading_datetime"), "loaded_at": current_timestamp()}
    )


def build_daily_summary(levels: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate level statistics, risk metrics and any `extra_aggs` by station and day."""
    time_key = col("time_key")
    return (
        levels.groupBy("station_key", "time_key")
        .agg(
            count("*").alias("reading_count"),
            avg("water_level").alias("avg_water_level"),
            F.max("water_level").alias("max_water_level"),
            F.min("water_level").alias("min_water_level"),
            safe_stddev("water_level").alias("stddev_water_level"),
            F.sum("is_high_risk").alias("high_risk_readings"),
            avg("risk_score").alias("avg_risk_score"),
            *extra_aggs,
        )
        .withColumns(
            {
                "year": (time_key / 10000).cast("int"),
                "month": (time_key / 100).cast("int") % 100,
            }
        )
    )


def detect_flood_events(
    levels: DataFrame, stations: DataFrame, max_gap: timedelta = MAX_EPISODE_GAP
) -> DataFrame:
    """Group consecutive high readings at most `max_gap` apart into flood events.

    An event is severe if its peak reaches the station's record high, and moderate if it reaches
    the midpoint between the typical high and the record high.
    """
    is_high = when(col("is_high_risk") == 1, True)
    events = lookup_join(
        find_consecutive_runs(
            levels, "station_key", "reading_datetime", "water_level", is_high, max_gap
        ),
        stations.select(*SCALE_COLUMNS),
        key=["station_key"],
        spread_by=["first"],
        how="inner",
    )
    peak = col("peak")
    record_high = col("max_on_record_value")
    severity = (
        when(peak >= record_high, "SEVERE")
        .when(peak >= (col("typical_high") + record_high) / 2, "MODERATE")
        .otherwise("MINOR")
    )
    return events.select(
        "station_key",
        col("first").alias("event_start"),
        col("last").alias("event_end"),
        elapsed_time("first", "last", HOUR).alias("event_duration_hours"),
        col("rows").alias("reading_count"),
        peak.alias("peak_water_level"),
        severity.alias("event_severity"),
    ).withColumns(month_columns("event_start"))


def risk_assessments(levels: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Return each station's latest reading with its risk and water level trend."""
    reading = struct("reading_datetime", "water_level", "is_high_risk", "risk_score")
    latest_two = (
        latest_per_key(levels, ["station_key"], ["reading_datetime"], count=2)
        .groupBy("station_key")
        .agg(
            F.max(reading).alias("now"),
            when(count("*") == 2, F.min(reading)).alias("before"),
        )
    )
    change = col("now.water_level") - col("before.water_level")
    trend = (
        when(change > 0, "RISING")
        .when(change < 0, "FALLING")
        .when(change == 0, "STEADY")
    )
    return latest_two.join(dim_stations, "station_key").select(
        "station_key",
        "region",
        "flood_risk_category",
        "now.*",
        change.alias("level_change"),
        trend.alias("trend"),
    )
