"""Data quality validators that identify or count invalid rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    map_keys,
    sort_array,
    split,
    struct,
    when,
)

from gaugeflow import schemas
from gaugeflow.functions.documents import decode
from gaugeflow.functions.numbers import flag, percentage, total
from gaugeflow.functions.text import uri_id
from gaugeflow.functions.times import utc_date
from gaugeflow.operators import payloads
from gaugeflow.operators.entities import STATIONS
from gaugeflow.operators.joins import find_orphan_keys

# Required keys of a raw warning, in check order, mapped to the verdict used when one is missing.
REQUIRED_WARNING_KEYS = {
    "@id": "missing_id",
    "severity": "missing_severity",
    "floodArea": "missing_flood_area",
}

DAILY_MEASURES = (
    "reading_count",
    "avg_water_level",
    "max_water_level",
    "min_water_level",
    "stddev_water_level",
    "high_risk_readings",
    "avg_risk_score",
)

# Added to a tolerance so that floating-point error does not decide a borderline case.
TOLERANCE_EPSILON = 1e-9


def profile_reading_keys(
    readings: DataFrame, level_range: tuple[float, float]
) -> DataFrame:
    """Count rows, null levels and out-of-range levels per reading key, including null keys."""
    level = col("water_level")
    return readings.groupBy("reading_datetime", "station_id").agg(
        F.count("*").alias("rows"),
        count_if(level.isNull()).alias("null_levels"),
        count_if(~level.between(*level_range)).alias("bad_levels"),
    )


def summarize_reading_quality(
    readings: DataFrame,
    max_null_percentage: float = 5.0,
    level_range: tuple[float, float] = schemas.LEVEL_BOUNDS,
) -> DataFrame:
    """Summarize null rates, duplicate keys and out-of-range levels of typed readings in one row."""
    row_count = col("rows")
    null_counts = {
        "station_id_null_pct": when(isnull("station_id"), row_count),
        "water_level_null_pct": col("null_levels"),
        "reading_datetime_null_pct": when(isnull("reading_datetime"), row_count),
    }
    metrics = profile_reading_keys(readings, level_range).agg(
        total(row_count).alias("record_count"),
        *(
            percentage(total(count), total(row_count)).alias(name)
            for name, count in null_counts.items()
        ),
        count_if(row_count > 1).alias("duplicate_keys"),
        total(row_count - 1).alias("surplus_rows"),
        total("bad_levels").alias("invalid_levels"),
    )
    warning_conditions = [col(name) > max_null_percentage for name in null_counts]
    warning_conditions += [col("duplicate_keys") > 0, col("invalid_levels") > 0]
    return metrics.withColumn("warning_count", sum(map(flag, warning_conditions)))


def warning_verdicts(bronze: DataFrame) -> DataFrame:
    """Return each raw warning's first failure, or `valid`. Null-valued keys count as present."""
    warnings = payloads.filter_by_topics(bronze, [schemas.WARNINGS_TOPIC])
    item_schema = {key: (key, "variant") for key in REQUIRED_WARNING_KEYS}
    items = payloads.explode_items(warnings, item_schema)
    item = col("item")
    missing = [
        when(item[key].isNull(), name) for key, name in REQUIRED_WARNING_KEYS.items()
    ]
    is_allowed = decode(item["severity"], "string").isin(*schemas.SEVERITIES)
    verdict = coalesce(*missing, when(is_allowed, "valid"), lit("invalid_severity"))
    return items.select(
        "kafka_partition",
        "kafka_offset",
        "item_pos",
        uri_id(decode(item["@id"], "string")).alias("flood_id"),
        verdict.alias("verdict"),
    )


def find_duplicate_keys(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct attribute sets."""
    return (
        df.groupBy(key, *attributes)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("attribute_sets"))
        .filter("row_count > 1")
    )


def duplicate_stations(station_items: DataFrame) -> DataFrame:
    """Return stations with multiple valid records, showing whether names and location agree."""
    attributes = ("station_name", "river_name", "town", "latitude", "longitude")
    return find_duplicate_keys(STATIONS.valid(station_items), "station_id", attributes)


def count_violations(quarantines: Mapping[str, DataFrame]) -> DataFrame:
    """Count quarantined rows by table, broker date and violated rule."""
    violation_dfs = (
        df.select(
            lit(name).alias("table_name"),
            utc_date("kafka_timestamp").alias("broker_date"),
            explode(split("violations", ",")).alias("violation"),
        )
        for name, df in quarantines.items()
    )
    violations = reduce(DataFrame.union, violation_dfs)
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("row_count"))


def orphan_references(
    readings: DataFrame, stations: DataFrame, warnings: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return station IDs in readings and area IDs in warnings with no parent row in silver."""
    orphan_stations = find_orphan_keys(readings, stations, "station_id")
    orphan_areas = find_orphan_keys(warnings, areas, "area_id")
    return orphan_stations.select(
        lit("readings_to_stations").alias("relation"), "*"
    ).union(orphan_areas.select(lit("warnings_to_areas"), "*"))


def find_summary_mismatches(
    stored: DataFrame, actual: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return the station-days where the stored and recomputed daily summaries differ."""
    join_keys = ["station_key", "time_key"]
    joined = stored.select(*join_keys, struct(*DAILY_MEASURES).alias("stored")).join(
        actual.select(*join_keys, struct(*DAILY_MEASURES).alias("actual")),
        join_keys,
        "full",
    )

    def is_mismatch(measure: str) -> Column:
        left = col("stored")[measure]
        right = col("actual")[measure]
        exceeds_tolerance = F.abs(left - right) > tolerance + TOLERANCE_EPSILON
        return coalesce(exceeds_tolerance, left.isNull() != right.isNull())

    finding = (
        when(isnull("stored"), "MISSING")
        .when(isnull("actual"), "EXTRA")
        .when(greatest(*map(is_mismatch, DAILY_MEASURES)), "MISMATCH")
    )
    return joined.select(
        *join_keys,
        finding.alias("finding"),
        col("stored.reading_count").alias("stored_count"),
        col("actual.reading_count").alias("actual_count"),
        col("stored.avg_water_level").alias("stored_avg_level"),
        col("actual.avg_water_level").alias("actual_avg_level"),
    ).filter("finding IS NOT NULL")


def schema_drift(bronze: DataFrame) -> DataFrame:
    """Report item fields added or missing relative to the declared schema, per topic and day.

    Items are pre-aggregated by key set, since each day has very few distinct sets.
    """
    group_keys = ["topic", "broker_date"]
    key_sets = (
        payloads.filter_by_topics(bronze, schemas.TOPICS)
        .select(
            col("kafka_topic").alias("topic"),
            utc_date("kafka_timestamp").alias("broker_date"),
            explode(payloads.extract_items_array("map<string, variant>")).alias("item"),
        )
        .filter("item IS NOT NULL")
        .groupBy(*group_keys, sort_array(map_keys("item")).alias("keys"))
        .count()
    )

    expected = coalesce(
        *(
            when(col("topic") == topic, lit(list(item_schema)))
            for topic, item_schema in schemas.ITEM_SCHEMA_BY_TOPIC.items()
        )
    )
    drifted_keys = concat(
        array_except("keys", expected), array_except(expected, "keys")
    )
    drift_kind = when(array_contains("keys", col("field_name")), "ADDED").otherwise(
        "MISSING"
    )
    drift = (
        key_sets.withColumn("field_name", explode(drifted_keys))
        .groupBy(*group_keys, "field_name", drift_kind.alias("drift_kind"))
        .agg(F.sum("count").alias("affected_items"))
    )
    return drift.join(
        key_sets.groupBy(*group_keys).agg(F.sum("count").alias("total_items")),
        group_keys,
    )
