"""Sensor fault detection for readings that pass row-level validation: outliers, spikes, flatlines."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, try_divide, when

from gaugeflow.functions.numbers import safe_stddev
from gaugeflow.functions.times import DAY, HOUR, elapsed_time, follows_within
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.series import find_consecutive_runs, with_lag_lead
from gaugeflow.schemas import READING_COLUMNS


def level_anomalies(readings: DataFrame, max_z_score: float = 3.0) -> DataFrame:
    """Return readings more than `max_z_score` standard deviations from their station's mean."""
    station_stats = readings.groupBy("station_id").agg(
        avg("water_level").alias("station_mean"),
        safe_stddev("water_level").alias("station_stddev"),
    )
    joined = lookup_join(
        readings.select(*READING_COLUMNS),
        station_stats,
        key=["station_id"],
        spread_by=["reading_datetime"],
        how="inner",
    )
    z_score = try_divide(col("water_level") - col("station_mean"), "station_stddev")
    return joined.withColumn("z_score", z_score).filter(F.abs("z_score") > max_z_score)


def level_spikes(
    readings: DataFrame, min_jump: float = 0.5, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Return readings over `min_jump` metres above or below both adjacent ones within `max_gap`.

    Unlike a flood, which also lies far from the mean, a spike lasts for only one reading.
    """
    with_adjacent = with_lag_lead(
        readings.select(*READING_COLUMNS),
        "station_id",
        "reading_datetime",
        {
            "previous_level": ("water_level", -1),
            "previous_time": ("reading_datetime", -1),
            "next_level": ("water_level", 1),
            "next_time": ("reading_datetime", 1),
        },
    )
    level = col("water_level")
    rise = level - greatest("previous_level", "next_level")
    drop = level - least("previous_level", "next_level")
    jump = when(rise > min_jump, rise).when(drop < -min_jump, drop)
    return (
        with_adjacent.filter(
            follows_within("previous_time", "reading_datetime", max_gap)
        )
        .filter(follows_within("reading_datetime", "next_time", max_gap))
        .select(*READING_COLUMNS, "previous_level", "next_level", jump.alias("jump"))
        .filter("jump IS NOT NULL")
    )


def stuck_sensors(
    readings: DataFrame, min_readings: int = 12, max_gap: timedelta = DAY
) -> DataFrame:
    """Find each station's runs of at least `min_readings` consecutive identical levels."""
    level = col("water_level")
    runs = find_consecutive_runs(
        readings,
        "station_id",
        "reading_datetime",
        "water_level",
        level,
        max_gap,
        min_readings,
    )
    return runs.select(
        "station_id",
        col("first").alias("stuck_from"),
        col("last").alias("stuck_until"),
        elapsed_time("first", "last", HOUR).alias("stuck_hours"),
        col("rows").alias("reading_count"),
        col("peak").alias("water_level"),
    )
