"""Monitoring reports for feeds and jobs: freshness, volume, lag, latency and check results."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    max_by,
    percentile_approx,
    sequence,
    when,
)

from gaugeflow.config import Quality
from gaugeflow.functions.numbers import percentage, total
from gaugeflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed_time,
    start_of_day,
    month_columns,
    utc_date,
)
from gaugeflow.operators import payloads, requests
from gaugeflow.operators.series import counts_per_period


def station_freshness(
    readings: DataFrame,
    stations: DataFrame,
    as_of: datetime,
    max_age: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Return the age of each station's latest reading. Stations with no readings are also stale."""
    latest_readings = (
        readings.filter(col("reading_datetime") <= as_of)
        .groupBy("station_id")
        .agg(F.max("reading_datetime").alias("last_reading"))
    )
    last_reading = col("last_reading")
    return stations.join(latest_readings, "station_id", "left").select(
        "station_id",
        last_reading,
        elapsed_time(last_reading, lit(as_of), MINUTE).alias("age_minutes"),
        (last_reading.isNull() | (last_reading < as_of - max_age)).alias("is_stale"),
    )


def volume_by_period(
    bronze: DataFrame, readings: DataFrame, config: Quality = Quality()
) -> DataFrame:
    """Check hourly bronze message and daily silver reading counts against each layer's minimum."""

    def check_min_volume(layer: str, counts: DataFrame, min_records: int) -> DataFrame:
        meets_minimum = col("record_count") >= min_records
        return counts.select(
            lit(layer).alias("layer"), "*", meets_minimum.alias("meets_minimum")
        )

    hourly_counts = counts_per_period(bronze, "kafka_timestamp", HOUR)
    daily_counts = counts_per_period(readings, "reading_datetime", DAY)
    return check_min_volume(
        "bronze", hourly_counts, config.bronze.min_records_per_hour
    ).union(check_min_volume("silver", daily_counts, config.silver.min_records_per_day))


def payload_item_counts(bronze: DataFrame) -> DataFrame:
    """Count payload items, and responses with missing or empty `items`, per topic and day."""
    item_count = col("length")
    return (
        bronze.withColumn(
            "length", array_size(payloads.extract_items_array("struct<>"))
        )
        .groupBy(
            col("kafka_topic").alias("topic"),
            utc_date("kafka_timestamp").alias("broker_date"),
        )
        .agg(
            count("*").alias("message_count"),
            count_if(item_count.isNull()).alias("without_items"),
            count_if(item_count == 0).alias("empty_responses"),
            total(item_count).alias("item_count"),
            F.max(item_count).alias("max_items"),
        )
    )


def offset_lag(messages: DataFrame, landed_dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the offset range and the landed tables' consumer lag for each topic partition."""
    partition_cols = ["topic", "msg_partition"]
    broker_offsets = messages.groupBy(*partition_cols).agg(
        count("*").alias("message_count"),
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )
    lineage_dfs = (
        df.select("kafka_topic", "kafka_partition", "kafka_offset") for df in landed_dfs
    )
    landed_offsets = (
        reduce(DataFrame.union, lineage_dfs)
        .toDF(*partition_cols, "offset")
        .groupBy(*partition_cols)
        .agg(F.max("offset").alias("landed_offset"))
    )
    first_offset = col("first_offset")
    end_offset = col("end_offset")
    next_offset = coalesce(col("landed_offset") + 1, first_offset)
    return broker_offsets.join(landed_offsets, partition_cols, "left").select(
        *broker_offsets.columns,
        (end_offset - first_offset - col("message_count")).alias("lost_offsets"),
        "landed_offset",
        greatest(end_offset - next_offset, lit(0)).alias("consumer_lag"),
    )


def load_activity(load_times: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Return each table's last load time, total row count and recently loaded row count.

    Recent rows are those loaded since the start of the day before `as_of`. `load_times` maps each
    table name to a single-column DataFrame of its rows' load timestamps.
    """

    def summarize_loads(table_name: str, timestamps: DataFrame) -> DataFrame:
        return timestamps.toDF("loaded_at").agg(
            lit(table_name).alias("table_name"),
            F.max("loaded_at").alias("last_update"),
            count("*").alias("record_count"),
            count_if(col("loaded_at") >= start_of_day(as_of) - DAY).alias(
                "recent_records"
            ),
        )

    return reduce(
        DataFrame.union, (summarize_loads(*entry) for entry in load_times.items())
    )


def recent_check_results(
    check_log: DataFrame, as_of: date, lookback_days: int = 7
) -> DataFrame:
    """Return check results from the last `lookback_days` with null percentages, newest first."""
    return (
        check_log.filter(
            col("check_timestamp") >= start_of_day(as_of) - lookback_days * DAY
        )
        .select(
            "check_id",
            "layer",
            "table_name",
            "check_name",
            col("check_status").alias("status"),
            "error_count",
            "record_count",
            "null_count",
            percentage(col("null_count"), col("record_count")).alias("null_percentage"),
            "check_timestamp",
        )
        .orderBy(desc("check_timestamp"))
    )


def pass_rates(check_log: DataFrame, target_percentage: float = 99.0) -> DataFrame:
    """Return each table's daily check pass rate and whether it exceeds the target."""
    check_count = count("*")
    passed_count = count_if(col("check_status") == "PASS")
    check_date = utc_date("check_timestamp").alias("check_date")
    return check_log.groupBy("layer", "table_name", check_date).agg(
        check_count.alias("check_count"),
        passed_count.alias("passed_count"),
        percentage(passed_count, check_count).alias("pass_percentage"),
        (passed_count * 100 > check_count * target_percentage).alias("meets_target"),
    )


def job_history(job_runs: DataFrame) -> DataFrame:
    """Return each job's run and failure counts, successful run durations and latest run."""
    success_duration = when(isnull("error"), col("seconds"))
    return job_runs.groupBy("job").agg(
        count("*").alias("runs"),
        count("error").alias("failures"),
        avg(success_duration).alias("avg_seconds"),
        F.max(success_duration).alias("max_seconds"),
        F.max("started_at").alias("last_started"),
        max_by("error", "started_at").alias("last_error"),
    )


def feed_health(api_calls: DataFrame) -> DataFrame:
    """Return call and retry counts, failure rate, latency and last success per feed and day.

    Feeds are identified by topic, so the history endpoints of all stations count as one feed.
    """
    is_success = coalesce(col("http_status").between(200, 299), lit(False))
    return api_calls.groupBy(
        coalesce(requests.topic_of(col("endpoint")), lit("other")).alias("feed"),
        utc_date("called_at").alias("call_date"),
    ).agg(
        count("*").alias("call_count"),
        count_if(col("attempt") > 1).alias("retry_count"),
        percentage(count_if(~is_success), count("*")).alias("failure_percentage"),
        avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.max(when(is_success, col("called_at"))).alias("last_success"),
    )


def delivery_delays(deliveries: DataFrame) -> DataFrame:
    """Return measurement-to-broker latency percentiles, in seconds, per topic and month.

    `deliveries` holds parsed readings with their lineage columns, including invalid readings.
    """
    delay = elapsed_time("reading_datetime", "kafka_timestamp", SECOND)
    percentiles = percentile_approx("delay", [0.5, 0.95, 0.99], 2000)
    return (
        deliveries.filter("reading_datetime IS NOT NULL")
        .withColumns({"delay": delay, **month_columns("kafka_timestamp")})
        .groupBy("kafka_topic", "year", "month")
        .agg(
            count("*").alias("delivery_count"),
            count_if(col("delay") > 5 * 60).alias("over_5_minutes"),
            percentiles[0].alias("p50_seconds"),
            percentiles[1].alias("p95_seconds"),
            percentiles[2].alias("p99_seconds"),
        )
    )


def daily_station_coverage(deliveries: DataFrame) -> DataFrame:
    """Estimate the distinct count of reporting stations per day and per trailing 30-day window.

    Each day is aggregated into one HyperLogLog sketch, with a standard error of 0.8%. The trailing
    count merges sketches, so station IDs are never shuffled.
    """
    day = col("day")
    daily_sketches = deliveries.groupBy(utc_date("reading_datetime").alias("day")).agg(
        count("*").alias("deliveries"),
        hll_sketch_agg("station_id", 14).alias("stations"),
    )
    is_same_day = col("full_date") == day
    return (
        daily_sketches.withColumn(
            "full_date", explode(sequence(day, date_add(day, 29)))
        )
        .groupBy("full_date")
        .agg(
            F.max(when(is_same_day, col("deliveries"))).alias("delivery_count"),
            F.max(when(is_same_day, hll_sketch_estimate("stations"))).alias(
                "stations_day"
            ),
            hll_sketch_estimate(hll_union_agg("stations")).alias("stations_30d"),
        )
        .filter("delivery_count IS NOT NULL")
    )
