"""Per-station water level statistics: percentiles and hourly forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    lit,
    max_by,
    percentile_approx,
    regr_intercept,
    regr_slope,
    sequence,
    when,
)

from gaugeflow.functions.times import HOUR, period_index, period_start


def level_percentiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return each station's exact min and max, and percentiles with rank error 1 / `accuracy`."""
    percentiles = percentile_approx("water_level", [0.05, 0.5, 0.95], accuracy)
    return readings.groupBy("station_id").agg(
        count("*").alias("reading_count"),
        F.min("water_level").alias("min_level"),
        F.max("water_level").alias("max_level"),
        percentiles[0].alias("p05_level"),
        percentiles[1].alias("p50_level"),
        percentiles[2].alias("p95_level"),
    )


def project_hourly_levels(
    readings: DataFrame, horizon_hours: int = 6, min_pairs: int = 24
) -> DataFrame:
    """Forecast each station's hourly level with a first-order autoregressive (AR(1)) model.

    The least-squares fit is a regular aggregation, so no task holds a station's full history.
    Consecutive hours are also paired by grouping: each level is emitted for its hour and the next.
    """
    hourly_levels = readings.groupBy(
        "station_id", period_index("reading_datetime", HOUR).alias("hour")
    ).agg(max_by("water_level", "reading_datetime").alias("level"))

    shift, level = col("shift"), col("level")
    station_models = (
        hourly_levels.withColumn("shift", explode(lit([0, 1])))
        .groupBy("station_id", (col("hour") + shift).alias("hour"))
        .agg(
            F.max(when(shift == 0, level)).alias("level"),
            F.max(when(shift == 1, level)).alias("previous"),
        )
        .filter(level.isNotNull())
        .groupBy("station_id")
        .agg(
            count("previous").alias("training_pairs"),
            (F.min("previous") < F.max("previous")).alias("varies"),
            regr_slope("level", "previous").alias("slope"),
            regr_intercept("level", "previous").alias("intercept"),
            F.max("hour").alias("last_hour"),
            max_by("level", "hour").alias("last_level"),
        )
        .filter((col("training_pairs") >= min_pairs) & col("varies"))
    )

    predicted_level = aggregate(
        sequence(lit(1), "hours_ahead"),
        col("last_level"),
        lambda previous_level, _: col("intercept") + col("slope") * previous_level,
    )
    return station_models.withColumn(
        "hours_ahead", explode(sequence(lit(1), lit(horizon_hours)))
    ).select(
        "station_id",
        "hours_ahead",
        period_start(col("last_hour") + col("hours_ahead"), HOUR).alias(
            "forecast_hour"
        ),
        predicted_level.alias("predicted_level"),
        "training_pairs",
    )
