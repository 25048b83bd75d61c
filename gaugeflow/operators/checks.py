"""Pass/fail data quality checks for the bronze, silver and gold layers.

Each public function returns one row per check, with `table_name`, `check_name`, `record_count`,
`error_count`, `observed` and `status`. Checks on the same table are combined to minimize scans.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
)

from gaugeflow import schemas
from gaugeflow.config import BronzeLimits, GoldLimits, SilverLimits
from gaugeflow.functions.documents import is_valid_json
from gaugeflow.functions.numbers import flag, percentage, total
from gaugeflow.functions.times import DAY, HOUR, MINUTE, period_index
from gaugeflow.operators import facts
from gaugeflow.operators.star import StarSchema
from gaugeflow.operators.validation import profile_reading_keys, find_summary_mismatches
from gaugeflow.sources.scratch import materialize


def bronze_checks(
    messages: DataFrame,
    as_of: datetime,
    thresholds: BronzeLimits = BronzeLimits(),
    topics: Sequence[str] = schemas.TOPICS,
) -> DataFrame:
    """Check nulls, duplicate payloads, JSON format, source, volume and freshness per topic."""
    payload = col("payload")
    hours_ago = period_index(lit(as_of), HOUR) - period_index("broker_time", HOUR)
    hour = when(hours_ago.between(1, thresholds.volume_hours), hours_ago).alias("hour")
    # Payloads can be several megabytes, so scan them once and shuffle only their digests.
    digest = unhex(sha2(payload, 256)).alias("digest")
    is_first = (
        row_number().over(Window.partitionBy("table_name", "digest").orderBy("hour"))
        == 1
    )
    count_columns = ("record_count", "payloads", "documents", "distinct_payloads")
    aggregations = [
        F.max("newest").alias("newest"),
        *(F.sum(name).alias(name) for name in count_columns),
    ]
    meets_min_volume = isnotnull("hour") & (
        col("record_count") >= thresholds.min_records_per_hour
    )
    profile = (
        messages.groupBy(col("topic").alias("table_name"), digest, hour)
        .agg(
            F.count("*").alias("record_count"),
            F.count(payload).alias("payloads"),
            count_if(is_valid_json(payload.cast("string"))).alias("documents"),
            F.max("broker_time").alias("newest"),
        )
        .withColumn("distinct_payloads", flag(is_first & isnotnull("digest")))
        .groupBy("table_name", "hour")
        .agg(*aggregations)
        .groupBy("table_name")
        .agg(count_if(meets_min_volume).alias("busy_hours"), *aggregations)
    )
    payload_count = col("payloads")
    record_count = col("record_count")
    low_volume_hours = _count_low_volume_periods(
        thresholds.volume_hours, "busy_hours", thresholds.min_records_per_hour
    )
    return _build_report(
        profile,
        _check_error_rate(
            "nulls", record_count - payload_count, thresholds.max_null_percentage
        ),
        _check_error_rate(
            "duplicates",
            payload_count - col("distinct_payloads"),
            thresholds.max_duplicate_percentage,
        ),
        _check_error_rate("format", payload_count - col("documents")),
        _check_error_rate(
            "source", record_count * flag(~col("table_name").isin(*topics))
        ),
        _check_error_rate("volume", low_volume_hours),
        _check_error_rate(
            "freshness",
            flag(col("newest") < as_of - thresholds.max_age_minutes * MINUTE),
        ),
    )


def with_missing_topic_checks(
    report: DataFrame, topics: Sequence[str] = schemas.TOPICS
) -> DataFrame:
    """Append a failed freshness check to a bronze report for each topic with no messages."""
    expected_topics = report.sparkSession.range(1).select(
        explode(lit(list(topics))).alias("table_name"), lit(0).alias("record_count")
    )
    materialized_report = materialize(report)
    missing_topics = expected_topics.join(
        materialized_report, "table_name", "left_anti"
    )
    return materialized_report.union(
        _build_report(missing_topics, _check_error_rate("freshness", lit(1)))
    )


def cleaning_checks(
    typed_readings: DataFrame,
    silver_readings: DataFrame,
    stations: DataFrame,
    thresholds: SilverLimits = SilverLimits(),
    level_range: tuple[float, float] = schemas.LEVEL_BOUNDS,
) -> DataFrame:
    """Run the reading checks before and after cleaning to show its effect."""
    typed_report = reading_checks(
        "typed_readings", typed_readings, stations, thresholds, level_range
    )
    return typed_report.union(
        reading_checks(
            "silver_readings", silver_readings, stations, thresholds, level_range
        )
    )


def reading_checks(
    table_name: str,
    readings: DataFrame,
    stations: DataFrame,
    thresholds: SilverLimits = SilverLimits(),
    level_range: tuple[float, float] = schemas.LEVEL_BOUNDS,
) -> DataFrame:
    """Check readings for nulls, duplicate keys, level range, referential integrity and volume."""
    row_count = col("rows")
    station_id = col("station_id")
    day = col("day")
    count_columns = ("rows", "null_levels", "bad_levels")
    station_days = (
        profile_reading_keys(readings, level_range)
        .groupBy(station_id, period_index("reading_datetime", DAY).alias("day"))
        .agg(
            F.count("*").alias("instants"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .join(
            stations.select(station_id, lit(True).alias("is_listed")),
            "station_id",
            "left",
        )
    )
    metrics = {
        "record_count": row_count,
        "null_station_id": when(station_id.isNull(), row_count),
        "null_reading_datetime": when(day.isNull(), row_count),
        "null_water_level": col("null_levels"),
        "duplicates": when(
            station_id.isNotNull() & day.isNotNull(), row_count - col("instants")
        ),
        "range": col("bad_levels"),
        "references": when(station_id.isNotNull() & isnull("is_listed"), row_count),
    }
    meets_min_volume = day.isNotNull() & (
        col("record_count") >= thresholds.min_records_per_day
    )
    profile = (
        station_days.groupBy(day)
        .agg(*(total(count).alias(name) for name, count in metrics.items()))
        .agg(
            lit(table_name).alias("table_name"),
            coalesce(F.max(day) - F.min(day) + 1, lit(0)).alias("days"),
            count_if(meets_min_volume).alias("busy_days"),
            *(total(name).alias(name) for name in metrics),
        )
    )
    null_checks = [name for name in metrics if name.startswith("null_")]
    return _build_report(
        profile,
        *(
            _check_error_rate(name, col(name), thresholds.max_null_percentage)
            for name in null_checks
        ),
        _check_error_rate(
            "duplicates", col("duplicates"), thresholds.max_duplicate_percentage
        ),
        _check_error_rate("range", col("range")),
        _check_error_rate("references", col("references")),
        _check_error_rate(
            "volume",
            _count_low_volume_periods(
                col("days"), "busy_days", thresholds.min_records_per_day
            ),
        ),
    )


def gold_checks(star: StarSchema, thresholds: GoldLimits = GoldLimits()) -> DataFrame:
    """Check star schema nulls, key uniqueness, referential integrity, daily aggregates and KPIs."""
    levels = star["fact_water_levels"]
    null_count = count_if(greatest(*map(isnull, levels.columns))).alias("nulls")
    daily_summary = materialize(
        facts.build_daily_summary(
            levels, null_count, F.count("risk_score").alias("scores")
        )
    )
    mismatches = find_summary_mismatches(
        star["fact_daily_summary"], daily_summary, thresholds.aggregation_tolerance
    )
    station_count = col("record_count")
    reports = [
        _fact_checks(daily_summary, thresholds),
        _check_no_errors(
            "dimensions",
            "dimension_keys",
            _find_duplicate_dimension_keys(star),
            F.count("*"),
        ),
        _check_no_errors(
            "fact_water_levels",
            "references",
            _find_orphaned_facts(daily_summary, star),
            total("count"),
        ),
        _check_no_errors("fact_daily_summary", "aggregation", mismatches, F.count("*")),
        _build_report(
            _profile_table("dim_stations", star["dim_stations"]),
            _build_check(
                "station_count",
                station_count,
                station_count.between(*thresholds.station_count_range),
            ),
        ),
    ]
    return reduce(DataFrame.union, reports)


def _fact_checks(daily_summary: DataFrame, thresholds: GoldLimits) -> DataFrame:
    score_total = F.sum(col("avg_risk_score") * col("scores"))
    profile = daily_summary.agg(
        lit("fact_water_levels").alias("table_name"),
        total("reading_count").alias("record_count"),
        total("nulls").alias("nulls"),
        try_divide(score_total, F.sum("scores")).alias("score"),
    )
    null_count = col("nulls")
    avg_score = col("score")
    null_percentage = coalesce(percentage(null_count, col("record_count")), lit(0.0))
    return _build_report(
        profile,
        _build_check(
            "nulls",
            null_percentage,
            null_percentage <= thresholds.max_null_percentage,
            errors=null_count,
        ),
        _build_check(
            "avg_risk_score", avg_score, avg_score.between(*thresholds.risk_score_range)
        ),
    )


def _find_duplicate_dimension_keys(star: StarSchema) -> DataFrame:
    station_key_counts = (
        star["dim_stations"].groupBy("station_key").count().select("count")
    )
    time_key_counts = star["dim_time"].groupBy("time_key").count().select("count")
    return station_key_counts.union(time_key_counts).filter("count > 1")


def _find_orphaned_facts(daily_summary: DataFrame, star: StarSchema) -> DataFrame:
    """Return station-days with an unmatched station or time key, and their fact row `count`."""
    daily_summary = daily_summary.withColumnRenamed("reading_count", "count")
    for table, key in (("dim_stations", "station_key"), ("dim_time", "time_key")):
        dimension_keys = (
            star[table].select(key, lit(True).alias(f"in_{table}")).distinct()
        )
        daily_summary = daily_summary.join(dimension_keys, key, "left")
    return daily_summary.filter(isnull("in_dim_stations") | isnull("in_dim_time"))


def _count_low_volume_periods(
    total_periods: Column | int, passing_count_column: str, min_records: int
) -> Column:
    """Count periods below `min_records`, including empty periods unless `min_records` is 0."""
    return total_periods - col(passing_count_column) if min_records > 0 else lit(0)


def _profile_table(table_name: str, df: DataFrame, *metrics: Column) -> DataFrame:
    name_column = lit(table_name).alias("table_name")
    return df.agg(name_column, F.count("*").alias("record_count"), *metrics)


def _check_no_errors(
    table_name: str, check_name: str, violations: DataFrame, count_expr: Column
) -> DataFrame:
    profile = violations.agg(
        lit(table_name).alias("table_name"),
        lit(None).cast("bigint").alias("record_count"),
        count_expr.alias("errors"),
    )
    errors = col("errors")
    return _build_report(profile, _build_check(check_name, errors, errors == 0, errors))


def _check_error_rate(name: str, errors: Column, max_percentage: float = 0.0) -> Column:
    # Use decimal arithmetic so that an error rate exactly at a threshold such as 0.1% passes.
    scaled_threshold = col("record_count") * lit(Decimal(str(max_percentage)))
    return _build_check(name, errors, errors * 100 <= scaled_threshold, errors)


def _build_check(
    name: str, observed: Column, pass_condition: Column, errors: Column | None = None
) -> Column:
    return struct(
        lit(name).alias("check_name"),
        lit(errors).cast("bigint").alias("error_count"),
        observed.cast("double").alias("observed"),
        when(pass_condition, "PASS").otherwise("FAIL").alias("status"),
    )


def _build_report(profile: DataFrame, *checks: Column) -> DataFrame:
    return profile.select("table_name", "record_count", inline(array(*checks)))
