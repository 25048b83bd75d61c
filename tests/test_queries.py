"""Tests that compare each predefined query with its reference SQL."""

import inspect
import math
from bisect import bisect_left, bisect_right

import pytest

from gaugeflow.queries import (
    analysis,
    dashboards,
    gold,
    ingest,
    maintenance,
    monitoring,
    quality,
    silver,
    streams,
)
from gaugeflow.queries.sql import SQL_FILES, load_sql
from tests.compare import assert_same_rows, run_sql

PACKAGES = (
    ingest,
    silver,
    gold,
    dashboards,
    quality,
    monitoring,
    streams,
    maintenance,
    analysis,
)

FULLY_SPECIFIED_QUERIES = [
    query
    for package in PACKAGES
    for name, query in inspect.getmembers(package, inspect.isfunction)
    if query.__module__ == package.__name__ and name in SQL_FILES
]


# Sort keys for queries that guarantee row order. A leading minus sign means descending.
SORT_ORDERS = {
    "readings_in_range": ("-reading_datetime", "station_id"),
    "stations_by_type": ("station_id",),
    "risk_by_region": ("-risk_events",),
    "recent_quality_results": ("-check_timestamp",),
    "flood_event_stats": ("-event_count",),
    "regional_daily_trends": ("full_date",),
    "daily_level_trend": ("full_date",),
    "v_regional_analysis": ("-total_high_risk_events",),
    "top_stations": ("-high_risk_events", "station_name", "river_name"),
    "messages_to_top_stations": ("-high_risk_events", "station_name", "river_name"),
    "top_risk_stations": ("-high_risk_events", "station_key"),
}


@pytest.fixture
def checked(spark, feed_folder):
    """Provide a query runner that checks the reference SQL's columns and returns all columns."""

    def run_and_check(query, sql_name):
        result = query(spark, feed_folder).toArrow()
        expected = run_sql(load_sql(sql_name), feed_folder)
        assert_same_rows(result.select(expected.column_names), expected)
        return result.to_pandas()

    return run_and_check


def assert_within_rank_error(estimate, sorted_values, quantile, error):
    min_rank = max(math.floor((quantile - error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + error) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.mark.parametrize(
    "query", FULLY_SPECIFIED_QUERIES, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, feed_folder, query):
    result = query(spark, feed_folder).toArrow()
    assert_same_rows(result, run_sql(load_sql(query.__name__), feed_folder))
    if sort_order := SORT_ORDERS.get(query.__name__):
        sort_keys = [
            (key.lstrip("-"), "descending" if key[0] == "-" else "ascending")
            for key in sort_order
        ]
        assert result.sort_by(sort_keys).equals(result)


def test_sort_orders_reference_only_tested_queries():
    assert SORT_ORDERS.keys() <= {query.__name__ for query in FULLY_SPECIFIED_QUERIES}


def test_layer_run_metrics_record_duration_and_throughput(checked):
    metrics_pdf = checked(gold.layer_run_metrics, "rows_per_layer").sort_values(
        "started_at"
    )
    assert list(metrics_pdf.layer) == ["bronze", "silver", "gold"]
    assert list(metrics_pdf.rows_per_second) == pytest.approx(
        list(metrics_pdf.rows_in / metrics_pdf.duration_seconds)
    )
    assert metrics_pdf.within_target.all() and not metrics_pdf.has_failed.any()


def test_streaming_predictions_cover_merged_readings_and_beat_naive_baseline(checked):
    predictions_pdf = checked(streams.stream_forecast_scoring, "readings_to_predict")
    assert predictions_pdf.predicted_level.map(math.isfinite).all()
    model_mae = (
        (predictions_pdf.predicted_level - predictions_pdf.next_level).abs().mean()
    )
    assert (
        model_mae
        < (predictions_pdf.water_level - predictions_pdf.next_level).abs().mean()
    )


@pytest.mark.parametrize(
    ("query", "sql_name", "clock"),
    [
        (silver.silver_stations, "clean_stations", "processed_at"),
        (gold.fact_water_levels, "scored_readings", "loaded_at"),
        (streams.topics_to_bronze, "bronze_rows", "processing_timestamp"),
    ],
)
def test_query_matches_reference_sql_and_sets_audit_timestamp(
    checked, query, sql_name, clock
):
    assert checked(query, sql_name)[clock].notna().all()


def test_parsed_bronze_date_matches_ingestion_time(checked):
    bronze_pdf = checked(streams.parsed_bronze_ingest, "parsed_warning_responses")
    ingestion_dates = bronze_pdf.ingestion_time.dt.tz_convert("UTC").dt.strftime(
        "%Y-%m-%d"
    )
    assert (ingestion_dates == bronze_pdf.date_str).all()


def test_stream_progress_is_recorded_across_batches(checked):
    progress_pdf = checked(streams.stream_progress_metrics, "messages_per_topic")
    assert ((progress_pdf.batch_count > 0) == (progress_pdf.rows_processed > 0)).all()
    assert (
        (progress_pdf.rows_per_second > 0) == (progress_pdf.rows_processed > 0)
    ).all()
    assert progress_pdf.batch_count.max() == streams.REPLAY_STEPS


def test_stations_are_distributed_across_hash_partitions(checked):
    stations_pdf = checked(maintenance.write_by_station, "readings_per_station")
    assert stations_pdf.group_no.between(0, 9).all()
    assert stations_pdf.group_no.value_counts().max() <= len(stations_pdf) / 3


def test_z_order_narrows_per_file_min_max_ranges_for_both_columns(checked):
    readings_pdf = checked(maintenance.zorder_fact_table, "clustered_readings")
    assert readings_pdf.file_name.nunique() >= 16
    for column in ("station_key", "reading_datetime"):
        values = sorted(readings_pdf[column])
        file_ranges = (
            readings_pdf.groupby("file_name")[column]
            .agg(["min", "max"])
            .itertuples(index=False)
        )
        rows_per_range = [
            bisect_right(values, high) - bisect_left(values, low)
            for low, high in file_ranges
        ]
        assert sum(rows_per_range) / len(rows_per_range) / len(values) <= 0.5


def test_freshly_built_facts_need_no_compaction(checked):
    stats_pdf = checked(maintenance.table_file_stats, "fact_rows_per_month")
    assert (stats_pdf.bytes > 0).all()
    assert not stats_pdf.needs_compaction.any()


def test_level_percentiles_are_within_rank_error(spark, feed_folder):
    stations = run_sql(load_sql("sorted_station_levels"), feed_folder).to_pylist()
    expected = {station["station_id"]: station["levels"] for station in stations}
    rows = analysis.station_level_percentiles(spark, feed_folder).collect()
    assert len(rows) == len(expected)
    for row in rows:
        levels = expected[row.station_id]
        assert row.reading_count == len(levels)
        assert (row.min_level, row.max_level) == (levels[0], levels[-1])
        for estimate, quantile in (
            (row.p05_level, 0.05),
            (row.p50_level, 0.5),
            (row.p95_level, 0.95),
        ):
            assert_within_rank_error(estimate, levels, quantile, error=0.01)


def test_delay_percentiles_are_within_rank_error(spark, feed_folder):
    monthly_delays = run_sql(
        load_sql("sorted_delivery_delays"), feed_folder
    ).to_pylist()
    expected = {
        (row["kafka_topic"], row["year"], row["month"]): row["delays"]
        for row in monthly_delays
    }
    rows = monitoring.delivery_delay_percentiles(spark, feed_folder).collect()
    assert len(rows) == len(expected)
    for row in rows:
        delays = expected[row[:3]]
        assert row.delivery_count == len(delays)
        assert row.over_5_minutes == sum(delay > 300 for delay in delays)
        for estimate, quantile in zip(row[-3:], (0.5, 0.95, 0.99)):
            assert_within_rank_error(estimate, delays, quantile, error=0.005)


def test_station_coverage_approximates_exact_counts(spark, feed_folder):
    daily_counts = run_sql(load_sql("exact_station_coverage"), feed_folder).to_pylist()
    expected = {row["full_date"]: row for row in daily_counts}
    rows = monitoring.daily_station_coverage(spark, feed_folder).collect()
    assert len(rows) == len(expected)
    for row in rows:
        exact_counts = expected[row.full_date]
        assert row.delivery_count == exact_counts["delivery_count"]
        for column in ("stations_day", "stations_30d"):
            assert row[column] == pytest.approx(exact_counts[column], rel=0.05, abs=2)


def test_forecast_beats_naive_baseline_on_holdout_period(checked):
    predictions_pdf = checked(analysis.level_forecast, "forecast_test_rows")
    assert predictions_pdf.predicted_level.map(math.isfinite).all()
    model_mae = (
        (predictions_pdf.predicted_level - predictions_pdf.next_level).abs().mean()
    )
    assert (
        model_mae
        < 0.9 * (predictions_pdf.water_level - predictions_pdf.next_level).abs().mean()
    )
