"""Tests for the physical plan properties that jobs rely on at scale."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from gaugeflow.operators import checks, dashboards, features, joins
from gaugeflow.queries import dashboards as dashboard_queries
from gaugeflow.queries import monitoring, quality, silver
from gaugeflow.queries.feeds import Feeds
from tests.build import at, random_series, make_series_df
from tests.compare import assert_same_rows


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


def test_readings_as_of_deduplicates_before_shuffle_and_pushes_down_filters(
    spark, feed_folder
):
    pre_shuffle_plan = get_executed_plan(
        silver.readings_as_of(spark, feed_folder)
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert "LessThanOrEqual(kafka_timestamp" in pre_shuffle_plan
    assert "measure_uri" not in pre_shuffle_plan


def test_date_range_filter_is_pushed_down_on_string_timestamps(spark, feed_folder):
    plan = get_executed_plan(silver.readings_in_range(spark, feed_folder))
    assert (
        "GreaterThanOrEqual(date_time,2025-11-14), LessThan(date_time,2025-12-17)"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        silver.trailing_features,
        quality.level_anomalies,
        quality.level_spikes,
        monitoring.reading_gaps,
        monitoring.daily_completeness,
        monitoring.volume_by_period,
        dashboard_queries.top_stations,
        dashboard_queries.risk_heatmap,
        dashboard_queries.regional_daily_trends,
        dashboard_queries.flood_event_stats,
    ],
    ids=lambda query: query.__name__,
)
def test_readings_are_scanned_once_and_no_broadcast_is_forced(
    spark, feed_folder, settings, query
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(query(spark, feed_folder))
    assert plan.count("reading_items.parquet") == 1
    for forbidden_node in ("Broadcast", "Cartesian", "Python"):
        assert forbidden_node not in plan


@pytest.fixture(scope="module")
def star(spark, feed_folder):
    return Feeds(spark, feed_folder).gold_lakehouse().star()


@pytest.mark.parametrize(
    "chart",
    [
        dashboards.top_stations,
        dashboards.top_risk_stations,
        dashboards.station_map,
        dashboards.station_grid,
        dashboards.risk_by_region,
        dashboards.regional_ranking,
    ],
    ids=lambda chart: chart.__name__,
)
def test_gold_charts_scan_daily_summary_instead_of_water_level_fact(star, chart):
    plan = get_executed_plan(chart(star))
    assert "fact_daily_summary" in plan and "fact_water_levels" not in plan


def test_checks_scan_payloads_once_and_do_not_rescan_profiled_fact(
    spark, feed_folder, star
):
    messages_df = Feeds(spark, feed_folder).read("topic_messages")
    bronze_plan = get_executed_plan(checks.bronze_checks(messages_df, at()))
    assert (
        bronze_plan.count("topic_messages.parquet"),
        bronze_plan.count("Exchange"),
    ) == (1, 4)
    assert "/fact_water_levels" not in get_executed_plan(checks.gold_checks(star))


def test_daily_level_trend_prunes_partitions_by_year(star):
    plan = get_executed_plan(dashboards.daily_level_trend(star, 2025))
    (scan,) = (line for line in plan.splitlines() if "fact_daily_summary" in line)
    assert "= 2025" in scan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_lookup_join_distributes_skewed_key_when_lookup_is_not_broadcast(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(8000).withColumn("key", lit(0))
    lookup_df = spark.range(10).selectExpr("int(id) AS key", "'found' AS note")
    joined_df = joins.lookup_join(
        skewed_df, lookup_df, ["key"], spread_by=["id"], how="left"
    )
    partition_counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(F.count("note"))
    )
    rows_per_partition = [count for _, count in partition_counts_df.collect()]
    assert sum(rows_per_partition) == 8000
    assert max(rows_per_partition) < 8000 / 3


@pytest.mark.parametrize(
    "operator", [features.centred_features, features.trailing_features]
)
def test_features_distribute_skewed_station_without_changing_result(
    spark, settings, operator
):
    settings({"spark.sql.adaptive.enabled": "false"})
    readings_df = spark.range(20000).selectExpr(
        "'busy' AS station_id",
        "timestamp_seconds(id * 3000) AS reading_datetime",
        "sin(id) AS water_level",
    )
    partitioned_result = (
        operator(readings_df).withColumn("task", spark_partition_id()).toArrow()
    )
    assert partitioned_result["task"].to_pandas().value_counts().max() < 20000 / 4

    settings({"spark.sql.shuffle.partitions": "1"})
    assert_same_rows(partitioned_result.drop_columns("task"), operator(readings_df))


def test_trailing_features_sort_readings_once_with_broadcast_disabled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    readings_df = make_series_df(spark, random_series(seed=3))
    plan = get_executed_plan(features.trailing_features(readings_df))
    # One sort covers the readings; the other two process only one row per segment.
    assert plan.count("Sort [") == 3
