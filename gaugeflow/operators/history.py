"""Change history of records across deliveries, which the current-state silver tables do not keep."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, when

from gaugeflow.functions.times import HOUR, elapsed_time
from gaugeflow.operators.entities import READINGS, STATIONS, WARNINGS
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.series import latest_per_key, with_lag_lead
from gaugeflow.operators.warning_periods import severity_name, severity_rank
from gaugeflow.schemas import DELIVERY_ORDER, STOOD_DOWN

TRACKED_ATTRIBUTES = (
    *STATIONS.attributes,
    "typical_low",
    "typical_high",
    "max_on_record_value",
)


def station_history(station_items: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each station, with validity ranges from Kafka timestamps.

    An unchanged record does not create a version. The current version has a null `valid_until`.
    """
    key, time_col = "station_id", "valid_from"
    deliveries = STATIONS.valid(station_items).withColumn(
        time_col, col("kafka_timestamp")
    )
    states = latest_per_key(deliveries, [key, time_col], DELIVERY_ORDER).select(
        key, time_col, struct(*TRACKED_ATTRIBUTES).alias("state")
    )
    with_previous = with_lag_lead(
        states, key, time_col, {"state_before": ("state", -1)}
    )
    changes = with_previous.filter("state IS DISTINCT FROM state_before").drop(
        "state_before"
    )
    versions = with_lag_lead(changes, key, time_col, {"valid_until": (time_col, 1)})
    return versions.select(key, time_col, "valid_until", "state.*")


def reading_revisions(reading_items: DataFrame) -> DataFrame:
    """Return readings whose level differs between their first and latest valid delivery."""
    delivery_order = struct(*DELIVERY_ORDER)
    return (
        READINGS.valid(reading_items)
        .groupBy(*READINGS.key)
        .agg(
            min_by("water_level", delivery_order).alias("first_level"),
            max_by("water_level", delivery_order).alias("water_level"),
            F.min("kafka_timestamp").alias("first_delivered"),
            F.max("kafka_timestamp").alias("last_delivered"),
        )
        .filter("first_level != water_level")
    )


def warning_lifecycles(warning_items: DataFrame) -> DataFrame:
    """Summarise the start, peak severity and end of every warning that was ever active.

    Versions are identified by event time, so those without a parseable timestamp are dropped.
    `ended_at` is the time of the first version after the last active one. `end_reason` is
    STOOD_DOWN if that version says so, and UNKNOWN_SEVERITY if its severity is missing or misspelt.
    """
    changed_at = col("time_message_changed")
    rank = severity_rank(col("severity"))
    key = ["flood_id", "time_message_changed"]
    versions = latest_per_key(
        WARNINGS.clean(warning_items).dropna(subset=key), key, DELIVERY_ORDER
    )
    active_at = when(rank.isNotNull(), changed_at)
    # Aggregate and join back, since a warning with many versions would skew a window partition.
    last_active = versions.groupBy("flood_id").agg(
        F.max(active_at).alias("last_in_force")
    )
    versions = lookup_join(
        versions, last_active, ["flood_id"], ["time_message_changed"], how="inner"
    )
    inactive_at = when(changed_at > col("last_in_force"), changed_at)
    reason = when(col("severity") == STOOD_DOWN, "STOOD_DOWN").otherwise(
        "UNKNOWN_SEVERITY"
    )
    lifecycles = versions.groupBy("flood_id").agg(
        count("*").alias("version_count"),
        F.min(active_at).alias("started_at"),
        min_by("severity", active_at).alias("first_severity"),
        F.min(when(rank.isNotNull(), struct(rank.alias("rank"), changed_at))).alias(
            "worst"
        ),
        F.min(inactive_at).alias("ended_at"),
        min_by(reason, inactive_at).alias("end_reason"),
    )
    return lifecycles.filter("started_at IS NOT NULL").select(
        "flood_id",
        "version_count",
        "started_at",
        "first_severity",
        severity_name(col("worst.rank")).alias("worst_severity"),
        elapsed_time("started_at", "worst.time_message_changed", HOUR).alias(
            "hours_to_worst"
        ),
        "ended_at",
        "end_reason",
    )
