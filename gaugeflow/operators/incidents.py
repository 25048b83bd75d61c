"""Extraction incident detection: API failures, rate limiting and data lag."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from gaugeflow.config import Alerts
from gaugeflow.functions.numbers import flag
from gaugeflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    elapsed_time,
    follows_within,
    period_index,
    period_start,
    add_duration,
)

HEALTH_WINDOW = 15 * MINUTE
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Incident types: API call incidents, each mapped to its triggering alert column, and data lag.
CALL_INCIDENT_ALERT_COLUMNS = {
    "API_FAILURES": "failure_alert",
    "RATE_LIMIT": "rate_limit_alert",
}
LAG_INCIDENT = "DATA_LAG"


def merge_intervals(
    intervals: DataFrame, key: str, max_gap: timedelta = timedelta()
) -> DataFrame:
    """Merge each key's `start` to `end` intervals that overlap or are at most `max_gap` apart.

    Each key is one window partition, so pass intervals pre-aggregated over minutes, not raw events.
    """
    window = Window.partitionBy(key).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap", flag(~follows_within(max_previous_end, "start", max_gap))
        )
        .withColumn("spell", F.sum("after_gap").over(window))
        .groupBy(key, "spell")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("spell")
    )


def find_feed_silences(
    active_intervals: DataFrame, as_of: datetime, max_silence: timedelta
) -> DataFrame:
    """Find each topic's activity gaps over `max_silence`. A gap open at `as_of` has a null end."""
    next_start = lead("start").over(Window.partitionBy("topic").orderBy("start"))
    gap_start = col("end").alias("silent_from")
    gaps = active_intervals.select("topic", gap_start, next_start.alias("silent_until"))
    gap_end = coalesce("silent_until", lit(as_of))
    return gaps.filter(~follows_within("silent_from", gap_end, max_silence)).withColumn(
        "silent_minutes", elapsed_time("silent_from", gap_end, MINUTE)
    )


def detect_call_incidents(call_health: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows with the same alert into incidents."""
    raised_alerts = (
        when(col(alert), kind) for kind, alert in CALL_INCIDENT_ALERT_COLUMNS.items()
    )
    windows = call_health.select(
        explode(array_compact(array(*raised_alerts))).alias("alert_kind"),
        col("window_start").alias("start"),
        add_duration("window_start", HEALTH_WINDOW).alias("end"),
    )
    return _as_incidents(
        merge_intervals(windows, "alert_kind").withColumn("subject", lit("api"))
    )


def detect_lag_incidents(
    silences: DataFrame, as_of: datetime, config: Alerts = Alerts()
) -> DataFrame:
    """Return an incident for each day a feed gap exceeds the threshold within business hours."""
    gap_end = coalesce("silent_until", lit(as_of))
    days = sequence(period_index("silent_from", DAY), period_index(gap_end, DAY))
    weekday = F.weekday(date_from_unix_date(col("day").cast("int")))
    day_start = period_start(col("day"), DAY)
    business_start, business_end = (
        add_duration(day_start, hour * HOUR) for hour in config.business_hours
    )
    daily_gaps = (
        silences.withColumn("day", explode(days))
        .filter(weekday.isin([WEEKDAYS.index(name) for name in config.business_days]))
        .select(
            lit(LAG_INCIDENT).alias("alert_kind"),
            col("topic").alias("subject"),
            greatest("silent_from", business_start).alias("start"),
            least(gap_end, business_end).alias("end"),
        )
    )
    return _as_incidents(daily_gaps).filter(
        col("duration_minutes") > config.max_silence_minutes
    )


def _as_incidents(intervals: DataFrame) -> DataFrame:
    incidents = intervals.selectExpr(
        "alert_kind", "subject", "start AS started_at", "end AS ended_at"
    )
    return incidents.withColumn(
        "duration_minutes", elapsed_time("started_at", "ended_at", MINUTE)
    )
