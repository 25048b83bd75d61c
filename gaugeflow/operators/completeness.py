"""Measure the completeness of readings against each station's declared reporting period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    size,
)

from gaugeflow.functions.numbers import percentage
from gaugeflow.functions.times import DAY, SECOND, elapsed_time, in_date_range, utc_date
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.series import with_lag_lead


def reading_gaps(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Find gaps between consecutive readings where at least one expected reading is missing."""
    intervals = with_lag_lead(
        readings.select("station_id", col("reading_datetime").alias("gap_end")),
        "station_id",
        "gap_end",
        {"gap_start": ("gap_end", -1)},
    )
    elapsed_periods = elapsed_time("gap_start", "gap_end", SECOND) / col(
        "period_seconds"
    )
    return (
        lookup_join(
            intervals,
            _get_reporting_periods(stations),
            ["station_id"],
            spread_by=["gap_end"],
            how="inner",
        )
        .withColumn("missing_readings", floor(elapsed_periods) - 1)
        .filter("missing_readings > 0")
        .select(
            "station_id", "gap_start", "gap_end", "period_seconds", "missing_readings"
        )
    )


def daily_completeness(
    readings: DataFrame,
    stations: DataFrame,
    as_of: date,
    target_percentage: float = 95.0,
) -> DataFrame:
    """Compute the percentage of stations with complete readings for each day before `as_of`.

    A known station is expected every day from its first reading onward, so an ongoing outage
    keeps counting against the target.
    """
    day = col("full_date")
    station_days = _station_day_completeness(readings, stations).filter(day < as_of)
    expected_station_days = (
        station_days.groupBy("station_id")
        .agg(F.min(day).alias("first"))
        .select(explode(sequence("first", lit(as_of - DAY))).alias("full_date"))
        .withColumn("full", lit(False))
    )
    expected_count = count_if(~col("full"))
    complete_count = count_if("full")
    return (
        expected_station_days.union(
            station_days.filter("is_full").select(day, lit(True))
        )
        .groupBy(day)
        .agg(
            expected_count.alias("expected_stations"),
            complete_count.alias("complete_stations"),
            percentage(complete_count, expected_count).alias("complete_percentage"),
            (complete_count * 100 > expected_count * target_percentage).alias(
                "meets_target"
            ),
        )
    )


def find_incomplete_date_ranges(
    readings: DataFrame, stations: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per station that has incomplete days in the date range.

    `missing_days` counts the incomplete days; `first` and `last` are the earliest and latest.
    """
    readings_in_range = readings.filter(
        in_date_range(col("reading_datetime"), start_date, end_date)
    )
    complete_days = (
        _station_day_completeness(readings_in_range, stations)
        .filter("is_full")
        .groupBy("station_id")
        .agg(collect_list("full_date").alias("full_days"))
    )
    all_dates = sequence(lit(start_date), lit(end_date))
    incomplete_dates = array_except(all_dates, coalesce("full_days", array()))
    station_coverage = _get_reporting_periods(stations).join(
        complete_days, "station_id", "left"
    )
    return station_coverage.select(
        "station_id",
        size(incomplete_dates).alias("missing_days"),
        array_min(incomplete_dates).alias("first"),
        array_max(incomplete_dates).alias("last"),
    ).filter("missing_days > 0")


def _station_day_completeness(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute `is_full` for each day with readings, for stations that have a reporting period."""
    expected_count = floor(DAY.total_seconds() / col("period_seconds"))
    return (
        readings.groupBy("station_id", utc_date("reading_datetime").alias("full_date"))
        .count()
        .join(_get_reporting_periods(stations), "station_id")
        .withColumn("is_full", col("count") >= expected_count)
    )


def _get_reporting_periods(stations: DataFrame) -> DataFrame:
    return stations.filter("period_seconds > 0").select("station_id", "period_seconds")
