"""Streaming tests covering restarts, late messages and reprocessed micro-batches."""

import random
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from gaugeflow import schemas
from gaugeflow.config import Alerts, Streaming
from gaugeflow.operators import models, payloads
from gaugeflow.operators.entities import READINGS, STATIONS
from gaugeflow.plans import training
from gaugeflow.sources.brokers import FolderBroker, replay
from gaugeflow.streaming import bronze, metrics, readings
from gaugeflow.streaming.runner import CATCH_UP, await_all
from tests.build import (
    at,
    make_df,
    make_message,
    make_messages_df,
    random_series,
    make_reading_message,
    make_series_df,
    collect_tuples,
)
from tests.compare import assert_same_rows


def remove_batch_commit(log_dir: str, batch_id: int) -> None:
    """Delete a batch's commit files to simulate a job stopping just before the commit."""
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        Path(log_dir, filename).unlink()


@pytest.fixture
def feed(lake, broker, send):
    """Return a helper that sends messages and runs a stream from its checkpoint until caught up."""

    def send_and_process(start_query, *messages, **options):
        send(*messages)
        start_query(lake, broker, CATCH_UP, **options).awaitTermination()

    return send_and_process


def test_uncommitted_bronze_batch_is_invisible_then_ingested_exactly_once(
    lake, broker, send
):
    for sent_at in (at(), at(days=-40)):
        send(make_message("stations", "same", sent_at), make_message("stray", "{}"))
        bronze.land_available(lake, broker)
    remove_batch_commit(f"{lake.checkpoint_path('bronze_stations')}/commits", 1)
    remove_batch_commit(f"{lake.bronze('stations').path}/_spark_metadata", 1)
    assert lake.read_bronze().count() == 1

    for _ in range(2):
        bronze.land_available(lake, broker)
        assert collect_tuples(lake.read_bronze(), "year", "month", "day") == [
            (2024, 11, 22),
            (2025, 1, 1),
        ]


def test_topic_startup_failure_does_not_stop_other_topics(spark, lake, broker, send):
    class PartiallyFailingBroker(FolderBroker):
        def stream(self, topics=(), batch_limit=None):
            if "stations" in topics:
                raise ConnectionError("made up")
            return super().stream(topics, batch_limit)

    for _ in range(3):
        send(make_message("stations", "{}"), make_message("flood-areas", "{}"))
    stream_config = Streaming(
        topics=("stations", "flood-areas"), batch_limit=1, until_caught_up=True
    )
    failures = bronze.BronzeIngest(
        lake, PartiallyFailingBroker(spark, broker.path), stream_config
    ).run()
    assert failures == {"stations": "made up"}
    summary = bronze.summarize_progress(lake.ingest_progress.read()).drop(
        "rows_per_second"
    )
    assert collect_tuples(summary) == [
        ("flood-areas", 3, False, 3),
        ("stations", 0, True, 0),
    ]


def test_parsed_ingest_retains_rows_with_malformed_payloads(lake, feed):
    # The malformed payloads are synthetic.
    topic = schemas.WARNINGS_TOPIC
    malformed_payloads = [None, '{"items": [{}]', "[]", '{"items": {}}']
    feed(
        bronze.start_parsed_ingest,
        make_message(topic, [{"severity": " x"}, None, {"severity": 1}]),
    )
    feed(
        bronze.start_parsed_ingest,
        *(make_message(topic, payload) for payload in malformed_payloads),
    )
    actual = collect_tuples(
        lake.parsed_bronze(topic).read(), "kafka_offset", "data.items.severity"
    )
    assert [severities for _, severities in actual] == [
        [" x", None, None],
        *[None] * len(malformed_payloads),
    ]


def test_routing_passes_or_dead_letters_every_message(lake, feed):
    # The malformed payloads are synthetic.
    feed(
        bronze.start_routing, make_message("stray", None), make_message("stations", b"")
    )
    feed(
        bronze.start_routing,
        make_message("stations", b'"\xff"'),
        make_message("stations", "{}"),
    )
    reasons = collect_tuples(bronze.read_dead_letters(lake), "reason")
    assert reasons == [("empty_payload",), ("invalid_json",), ("unknown_topic",)]
    assert collect_tuples(
        lake.routed_messages.read().filter("route = 'passed'"), "payload"
    ) == [(b"{}",)]


def test_silver_merge_applies_revisions_in_delivery_order_across_batches(lake, feed):
    start_query = readings.start_silver_merge
    feed(
        start_query,
        make_reading_message(("A", at(), 2.0), ("B", at(), 2.0), sent=at(days=2)),
    )
    feed(
        start_query,
        make_reading_message(
            ("A", at(), 1.0), ("A", at(days=-900), 1.0), sent=at(days=1)
        ),
        make_reading_message(("B", at(), 3.0), ("B", at(), 99.0), sent=at(days=3)),
    )
    remove_batch_commit(f"{lake.checkpoint_path('silver_readings')}/commits", 1)
    feed(start_query)
    actual = collect_tuples(lake.silver(READINGS).read(), *schemas.READING_COLUMNS)
    assert actual == [("A", at(days=-900), 1.0), ("A", at(), 2.0), ("B", at(), 3.0)]
    assert collect_tuples(lake.quarantine(READINGS).read(), "level_value") == [(99.0,)]


def test_deduplication_keeps_first_record_across_restarts(lake, feed):
    start_query = readings.start_deduplication
    feed(
        start_query,
        make_reading_message(("A", at(), 2.0), sent=at(hours=2)),
        make_reading_message(("A", at(), -999.0), ("A", at(), 1.0), sent=at(hours=1)),
    )
    feed(
        start_query,
        make_reading_message(("A", at(), 3.0), ("B", at(), 3.0), sent=at(days=900)),
    )
    remove_batch_commit(f"{lake.checkpoint_path('first_readings')}/commits", 1)
    feed(start_query)
    assert collect_tuples(lake.first_readings.read(), "station_id", "water_level") == [
        ("A", 1),
        ("B", 3),
    ]


def test_latest_reading_per_station_is_retained_across_restarts(lake, feed):
    start_query = readings.start_latest_readings
    feed(
        start_query,
        make_reading_message(*((name, at(hours=1), 1.0) for name in "ABCD")),
    )
    updates = [("A", at(), 2.0), ("B", at(hours=1), 2.0), ("C", at(hours=2), -999.0)]
    feed(start_query, make_reading_message(*updates, sent=at(days=1)))
    remove_batch_commit(f"{lake.checkpoint_path('latest_readings')}/commits", 1)
    feed(start_query)
    levels = dict(
        collect_tuples(lake.latest_readings.read(), "station_id", "water_level")
    )
    assert levels == {"A": 1.0, "B": 2.0, "C": 1.0, "D": 1.0}


@pytest.mark.usefixtures("either_join")
def test_live_readings_above_threshold_raise_alerts(spark, lake, feed):
    stations = [{"station_id": "A", "typical_high": 1.0}, {"station_id": "B"}]
    lake.silver(STATIONS).overwrite(make_df(spark, schemas.SILVER_STATIONS, stations))
    rows = [(name, at(), level) for name in "ABC" for level in (1.0, 5.0, 5.5, 51.0)]
    feed(readings.start_level_alerts, make_reading_message(*rows[:4]))
    remove_batch_commit(f"{lake.checkpoint_path('level_alerts')}/commits", 0)
    historical_message = make_reading_message(*rows, topic="historical-readings")
    feed(
        readings.start_level_alerts, make_reading_message(*rows[4:]), historical_message
    )
    alerts = collect_tuples(
        lake.level_alerts.read(), "station_id", "water_level", "threshold"
    )
    assert alerts == [
        ("A", 5.0, 1.0),
        ("A", 5.5, 1.0),
        ("B", 5.5, 5.0),
        ("C", 5.5, 5.0),
    ]


def test_running_stream_uses_threshold_of_newly_added_station(
    spark, lake, broker, send
):
    send(make_reading_message(("A", at(), 6.0)))
    query = readings.start_level_alerts(lake, broker, Streaming(trigger_seconds=0))
    try:
        query.processAllAvailable()
        stations = [{"station_id": "A", "typical_high": 1.0}]
        lake.silver(STATIONS).overwrite(
            make_df(spark, schemas.SILVER_STATIONS, stations)
        )
        send(make_reading_message(("A", at(hours=1), 2.0)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(lake.level_alerts.read(), "water_level", "threshold") == [
        (2.0, 1.0),
        (6.0, 5.0),
    ]


def test_invalid_utf8_payload_is_dead_lettered_and_yields_no_readings(spark):
    message = make_reading_message(("A", at(), 1.0))
    # The invalid byte is synthetic.
    malformed_df = make_messages_df(
        spark, {**message, "payload": message["payload"].replace(b"id/A", b"id/\xff")}
    )
    assert bronze.with_routes(malformed_df).first().reason == "invalid_json"
    assert READINGS.items(payloads.to_bronze(malformed_df)).isEmpty()


def test_streaming_predictions_match_batch_scoring_of_final_readings(spark, lake, feed):
    series = random_series(seed=8, longest=25)
    since = at(days=2)
    training.train_forecast(lake, make_series_df(spark, series), at(days=900))
    shuffled_rows = [(name, *row) for name, rows in series.items() for row in rows]
    random.Random(0).shuffle(shuffled_rows)
    feed(
        readings.start_forecast_scoring,
        make_reading_message(*shuffled_rows[4:]),
        since=since,
    )
    revised_rows = [
        (name, timestamp, level + 0.25) for name, timestamp, level in shuffled_rows[:8]
    ]
    feed(
        readings.start_forecast_scoring,
        make_reading_message(*revised_rows),
        since=since,
    )

    model = training.load_model(spark, lake.model_path(training.FORECAST_MODEL_NAME))
    expected = models.predict_levels(
        model, models.build_forecast_examples(lake.silver(READINGS).read())
    )
    actual = lake.level_predictions.read().select(*expected.columns)
    assert_same_rows(actual, expected.filter(expected.reading_datetime >= since))


def test_late_message_updates_its_ingest_rate_window(lake, feed):
    feed(
        metrics.start_ingest_rate,
        make_message("t", "ä"),
        make_message("t", None, at(days=45)),
    )
    feed(metrics.start_ingest_rate, make_message("t", "abc", at(seconds=59)))
    rates = collect_tuples(
        lake.ingest_rate.read(), "window_start", "message_count", "payload_bytes"
    )
    assert rates == [(at(), 2, 5), (at(days=45), 1, 0)]


@pytest.mark.parametrize(("lateness_days", "windows"), [(None, 4), (10, 3)])
def test_windows_close_only_when_watermark_is_configured(
    lake, broker, send, lateness_days, windows
):
    stream_config = Streaming(until_caught_up=True, lateness_days=lateness_days)
    for days in ((50,), (51,), (45, -30000)):
        send(*(make_message("t", None, at(days=day)) for day in days))
        metrics.start_ingest_rate(lake, broker, stream_config).awaitTermination()
    assert lake.ingest_rate.read().count() == windows


def test_far_future_timestamp_does_not_drop_other_messages_by_default(
    lake, broker, send
):
    for day in (0, 3650, 1, 2, 3):
        send(make_message("t", None, at(days=day)))
    stream_config = Streaming(until_caught_up=True, batch_limit=1)
    metrics.start_ingest_rate(lake, broker, stream_config).awaitTermination()
    assert lake.ingest_rate.read().count() == 5


def test_late_rows_merge_or_remove_incidents_and_weekends_are_excluded(
    spark, lake, broker, send
):
    def ingest_and_get_incidents(failed_minutes, message_hours):
        calls = [
            {"called_at": at(minutes=minute), "http_status": 500}
            for minute in failed_minutes
        ]
        lake.fetch_log.add(make_df(spark, schemas.FETCH_LOG, calls))
        send(
            *(
                make_message("stations", None, at(days=2, hours=hour))
                for hour in message_hours
            )
        )
        monday_10am = at(days=5, hours=10)
        await_all(
            metrics.start_incidents(
                lake, broker, lake.fetch_log, CATCH_UP, as_of=monday_10am
            )
        )
        return collect_tuples(
            lake.incidents.read(), "subject", "started_at", "duration_minutes"
        )

    monday_incident = ("stations", at(days=5, hours=9), 60)
    assert ingest_and_get_incidents([0, 50], [16]) == [
        ("api", at(minutes=-10), 25),
        ("api", at(minutes=40), 25),
        ("stations", at(days=2, hours=16), 60),
        monday_incident,
    ]
    assert ingest_and_get_incidents([25], [16.5]) == [
        ("api", at(minutes=-10), 75),
        monday_incident,
    ]


def test_failure_alert_requires_failure_rate_above_five_percent(spark, lake):
    def ingest_and_get_alerts(*statuses):
        calls = [{"called_at": at(), "http_status": status} for status in statuses]
        lake.fetch_log.add(make_df(spark, schemas.FETCH_LOG, calls))
        metrics.start_call_health(lake, lake.fetch_log, CATCH_UP).awaitTermination()
        return collect_tuples(
            lake.call_health.read(), "call_count", "failure_alert", "rate_limit_alert"
        )

    assert ingest_and_get_alerts(*[200] * 19, None) == [(20, False, False)] * 3
    assert ingest_and_get_alerts(429) == [(21, True, True)] * 3


def test_late_message_splits_or_removes_feed_gap(lake, feed):
    def ingest_and_get_gaps(*minutes):
        messages = [
            make_message("stations", None, at(minutes=minute)) for minute in minutes
        ]
        feed(metrics.start_feed_silences, *messages, as_of=at(minutes=200))
        return collect_tuples(
            lake.feed_silences.read(), "silent_minutes", "silent_until"
        )

    initial_gaps = ingest_and_get_gaps(0, 60, 160, 300)
    assert initial_gaps == [(40, None), (60, at(hours=1)), (100, at(minutes=160))]
    assert ingest_and_get_gaps(30, 80, 170) == [(80, at(minutes=160))]


def test_feed_gap_is_detected_without_new_messages_to_trigger_batch(lake, broker, send):
    last_message_at = datetime.now(UTC)
    send(make_message("stations", None, last_message_at))
    stream_config = Streaming(trigger_seconds=1)
    max_gap = timedelta(seconds=6)
    alert_config = Alerts(max_silence_minutes=max_gap / timedelta(minutes=1))
    query = metrics.start_feed_silences(lake, broker, stream_config, alert_config)
    try:
        for _ in range(600):
            progress = query.lastProgress
            if (
                progress
                and datetime.fromisoformat(progress.timestamp)
                > last_message_at + max_gap
            ):
                break
            time.sleep(0.1)
    finally:
        query.stop()
    assert datetime.fromisoformat(progress.timestamp) > last_message_at + max_gap

    metrics.start_feed_silences(lake, broker, CATCH_UP, alert_config).awaitTermination()
    gaps = collect_tuples(lake.feed_silences.read(), "silent_from", "silent_until")
    assert gaps == [(last_message_at, None)]


def test_replay_orders_by_broker_time_and_batches_equal_timestamps_together(
    spark, tmp_path
):
    messages_df = make_messages_df(
        spark, *(make_message("t", None, at(hours=hour)) for hour in (3, 1, 1, 1, 0, 2))
    )
    cumulative_counts = [
        broker.read().count()
        for broker in replay(messages_df, str(tmp_path / "topics"), 6)
    ]
    assert [count for count in cumulative_counts if count] == [1, 4, 6]
