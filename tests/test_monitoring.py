"""Tests for monitoring reports and estimates, using datasets small enough to verify by hand."""

from gaugeflow import schemas
from gaugeflow.operators import monitoring, payloads, statistics
from gaugeflow.operators.entities import READINGS
from tests.build import (
    READINGS_DDL,
    at,
    make_delivered_item,
    make_df,
    make_message,
    make_messages_df,
    make_reading_item,
    collect_tuples,
)


def test_level_percentiles_handle_outlier_and_single_reading(spark):
    rows = [("many", at(hours=rank), float(rank)) for rank in range(1, 40)]
    readings_df = make_df(
        spark, READINGS_DDL, [*rows, ("many", at(), 50.0), ("one", at(), -1.0)]
    )
    assert collect_tuples(statistics.level_percentiles(readings_df)) == [
        ("many", 40, 1, 50, 2, 20, 38),
        ("one", 1, -1, -1, -1, -1, -1),
    ]


def test_delivery_delays_include_all_records_with_parseable_timestamps(spark):
    items = [
        make_reading_item("", at(), None, delivered=at(seconds=delay))
        for delay in (300, 300.5)
    ]
    items += [
        make_reading_item("early", at(seconds=5), 1.0),
        make_delivered_item(date_time="soon"),
    ]
    delays_df = monitoring.delivery_delays(
        READINGS.clean(make_df(spark, schemas.READING_ITEMS, items))
    )
    assert collect_tuples(delays_df) == [
        ("water-levels", 2025, 1, 3, 1, 300, 300.5, 300.5)
    ]


def test_coverage_counts_distinct_stations_over_30_day_window(spark):
    station_days = [("A", 0), ("A", 0), ("B", 0), ("B", 29), ("C", 30)]
    rows = [(station_id, at(days=day), 1.0) for station_id, day in station_days]
    coverage_df = monitoring.daily_station_coverage(make_df(spark, READINGS_DDL, rows))
    assert [row[1:] for row in collect_tuples(coverage_df)] == [
        (3, 2, 2),
        (1, 1, 2),
        (1, 1, 2),
    ]


def test_station_is_stale_above_age_threshold_or_without_past_readings(spark):
    age_by_station = {"at the limit": 1800, "future": -1, "late": 1801}
    rows = [
        (station_id, at(seconds=-age), 1.0)
        for station_id, age in {**age_by_station, "unlisted": 0}.items()
    ]
    stations_df = make_df(spark, "station_id string", zip(age_by_station))
    freshness_df = monitoring.station_freshness(
        make_df(spark, READINGS_DDL, rows), stations_df, at()
    )
    assert collect_tuples(freshness_df, "station_id", "is_stale") == list(
        zip(age_by_station, [False, True, True])
    )


def test_consumer_lag_counts_from_ingested_offset_and_is_never_negative(spark):
    messages = [
        (offset, topic, 0)
        for topic in ("ahead", "behind", "new")
        for offset in (10, 14)
    ]
    ingested_items = [
        make_delivered_item(topic="ahead", kafka_offset=99),
        make_delivered_item(topic="behind", kafka_offset=11),
    ]
    lag_df = monitoring.offset_lag(
        make_df(spark, schemas.MESSAGES, messages),
        [make_df(spark, schemas.READING_ITEMS, ingested_items)],
    )
    actual = collect_tuples(lag_df, "topic", "lost_offsets", "consumer_lag")
    assert actual == [("ahead", 3, 0), ("behind", 3, 3), ("new", 3, 5)]


def test_feed_health_groups_station_history_endpoints_as_one_feed(spark):
    calls = [
        ("A", 1, 503, 30),
        ("A", 2, 200, 10),
        ("B", 1, 200, 20),
        ("C", 1, None, None),
    ]
    log_rows = [
        (
            i,
            i,
            attempt,
            at(hours=i),
            f"id/stations/{station_id}/readings",
            None,
            status,
            latency,
        )
        for i, (station_id, attempt, status, latency) in enumerate(calls)
    ]
    assert collect_tuples(
        monitoring.feed_health(make_df(spark, schemas.API_CALLS, log_rows))
    ) == [("historical-readings", at().date(), 4, 1, 50, 20, 30, at(hours=2))]


def test_payload_item_counts_distinguish_missing_from_empty_items(spark):
    messages_df = make_messages_df(
        spark,
        *(make_message("t", body) for body in ([{}, None, 1], [{}], [], "{}", None)),
    )
    counts_df = monitoring.payload_item_counts(payloads.to_bronze(messages_df))
    assert collect_tuples(counts_df) == [("t", at().date(), 5, 2, 1, 4, 3)]


def test_pass_rate_must_strictly_exceed_target(spark):
    statuses = ["PASS"] * 99 + [None]
    log_rows = [
        {"check_status": status, "check_timestamp": at()} for status in statuses
    ]
    (rates,) = collect_tuples(
        monitoring.pass_rates(make_df(spark, schemas.CHECK_LOG, log_rows))
    )
    assert rates[3:] == (100, 99, 99, False)


def test_load_activity_counts_recent_rows_from_start_of_yesterday(spark):
    loads_df = make_df(
        spark, "loaded timestamp", [(at(seconds=-1),), (at(),), (at(hours=30),)]
    )
    (activity,) = collect_tuples(
        monitoring.load_activity({"t": loads_df}, at(days=1).date())
    )
    assert activity == ("t", at(hours=30), 3, 2)
