"""Time-series features of silver readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofweek,
    explode,
    lag,
    lit,
    max_by,
    rint,
    sequence,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from gaugeflow.functions.numbers import flag
from gaugeflow.functions.times import (
    HOUR,
    elapsed_time,
    follows_within,
    is_weekend,
    to_microseconds,
    month_columns,
    period_index,
    period_start,
    utc_date,
    utc_hour,
)
from gaugeflow.operators.series import SEGMENT_DURATION, with_lag_lead
from gaugeflow.schemas import READING_COLUMNS

# Number of rows on each side of a reading in the centred window.
CENTRED_WINDOW_RADIUS = 2

# Scale factor that converts levels to fixed-point integers for the trailing sums.
FIXED_POINT_SCALE = 1e12


def centred_features(readings: DataFrame, by_time: bool = False) -> DataFrame:
    """Build the feature table: previous level, change, rolling statistics and calendar fields.

    Despite their names, `rolling_avg_3h` and `rolling_std_3h` cover five rows centred on the
    reading, regardless of their spacing. They leak future data, so do not use them for forecasting.
    `by_time` controls partitioning as in `with_lag_lead`.
    """
    offsets = [
        offset
        for offset in range(-CENTRED_WINDOW_RADIUS, CENTRED_WINDOW_RADIUS + 1)
        if offset
    ]
    offset_columns = {
        f"level_{offset:+d}": ("water_level", offset) for offset in offsets
    }
    windowed = with_lag_lead(
        readings.select(*READING_COLUMNS),
        "station_id",
        "reading_datetime",
        offset_columns,
        by_time,
    )

    # Subtracting the current row's level keeps the sums small, and exactly 0 for equal levels.
    level = col("water_level")
    deltas = [coalesce(col(name) - level, lit(0.0)) for name in offset_columns]
    count = 1 + sum(flag(col(name).isNotNull()) for name in offset_columns)
    mean_delta = sum(deltas) / count
    sum_of_squares = (
        sum(delta * delta for delta in deltas) - count * mean_delta * mean_delta
    )

    day = utc_date("reading_datetime")
    return windowed.select(
        *READING_COLUMNS,
        col("level_-1").alias("previous_level"),
        (level - col("level_-1")).alias("level_change"),
        (level + mean_delta).alias("rolling_avg_3h"),
        sqrt(try_divide(sum_of_squares, count - 1)).alias("rolling_std_3h"),
        utc_hour("reading_datetime").alias("hour"),
        dayofweek(day).alias("day_of_week"),
        flag(is_weekend(day)).alias("is_weekend"),
    ).withColumns(month_columns("reading_datetime"))


def trailing_features(
    readings: DataFrame, span: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Compute each reading's change and the trailing count, mean and stddev over `span`.

    Spark recomputes a sliding frame for every row, which is quadratic for a gauge that reports
    every few seconds. Here each frame is the difference of two cumulative sums. These use exact
    decimals, because floating-point cancellation in large sums would lose a small variance.
    """
    segment_duration = max(SEGMENT_DURATION, span)
    source_segment = period_index("reading_datetime", segment_duration)
    # Replicate readings at the end of a segment into the next, whose first frames include them.
    overlap_end = timestamp_micros(
        unix_micros("reading_datetime") + to_microseconds(span)
    )
    segmented = (
        readings.filter("station_id IS NOT NULL")
        .select(*READING_COLUMNS)
        .withColumn(
            "segment",
            explode(
                sequence(source_segment, period_index(overlap_end, segment_duration))
            ),
        )
        .repartition("station_id", "segment")
    )
    window = Window.partitionBy("station_id", "segment").orderBy("micros")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rangeBetween(
        Window.unboundedPreceding, -to_microseconds(span) - 1
    )

    def aggregate_over_frame(agg: Column) -> Column:
        return agg.over(cumulative_window) - coalesce(
            agg.over(preceding_window), lit(0)
        )

    level = col("water_level")
    count = col("readings_3h")
    scaled_level = rint(level * FIXED_POINT_SCALE).cast("bigint").cast("decimal(15)")
    # Sort each partition once, while the rows are narrow. The join reuses that sort order.
    windowed = (
        segmented.withColumn("micros", unix_micros("reading_datetime"))
        .sortWithinPartitions("station_id", "segment", "micros")
        .withColumn("steps", scaled_level)
        .withColumn("square", col("steps") * col("steps"))
        .withColumns(
            {
                "readings_3h": aggregate_over_frame(F.count("*")),
                "steps": aggregate_over_frame(F.sum("steps")),
                "square": aggregate_over_frame(F.sum("square")),
                "previous_level": lag(level).over(window),
            }
        )
        .join(
            _get_previous_segment_levels(segmented), ["station_id", "segment"], "left"
        )
    )
    variance_numerator = (count * col("square") - col("steps") * col("steps")).cast(
        "double"
    )
    scaled_stddev = sqrt(try_divide(variance_numerator, count * (count - 1)))
    return windowed.filter(col("segment") == source_segment).select(
        *READING_COLUMNS,
        (level - coalesce("previous_level", "level_before")).alias("level_change"),
        count,
        (col("steps").cast("double") / count / FIXED_POINT_SCALE).alias(
            "trailing_avg_3h"
        ),
        (scaled_stddev / FIXED_POINT_SCALE).alias("trailing_std_3h"),
    )


def hourly_levels(readings: DataFrame, max_gap: timedelta = 6 * HOUR) -> DataFrame:
    """Resample each station's levels hourly, so gauges with any sampling period can be compared.

    An hour between two readings is interpolated linearly, unless they are over `max_gap` apart.
    """
    time = col("reading_datetime")
    level = col("water_level")
    lead_columns = {
        "next_time": ("reading_datetime", 1),
        "next_level": ("water_level", 1),
    }
    intervals = with_lag_lead(
        readings.select(*READING_COLUMNS),
        "station_id",
        "reading_datetime",
        lead_columns,
    )
    end_time = when(
        follows_within(time, "next_time", max_gap), col("next_time")
    ).otherwise(time)
    hours = sequence(period_index(time, HOUR), period_index(end_time, HOUR))
    hour = period_start(col("hour"), HOUR)
    weight = elapsed_time(time, hour, HOUR) / elapsed_time(time, "next_time", HOUR)
    delta = coalesce(weight * (col("next_level") - level), lit(0.0))
    return (
        intervals.withColumn("hour", explode(hours))
        .filter((hour == time) | ((hour > time) & (hour < col("next_time"))))
        .select(
            "station_id",
            hour.alias("hour_start"),
            (level + delta).alias("water_level"),
            (hour != time).alias("is_interpolated"),
        )
    )


def _get_previous_segment_levels(segmented: DataFrame) -> DataFrame:
    """Return the previous segment's last level for each station and segment, regardless of age."""
    last_level = max_by("water_level", "reading_datetime").alias("last_level")
    previous_level = lag("last_level").over(
        Window.partitionBy("station_id").orderBy("segment")
    )
    segment_levels = segmented.groupBy("station_id", "segment").agg(last_level)
    return segment_levels.select(
        "station_id", "segment", previous_level.alias("level_before")
    )
