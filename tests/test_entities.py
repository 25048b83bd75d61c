"""Tests for transforming raw responses into silver and quarantined rows."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from gaugeflow import schemas
from gaugeflow.operators import lookups, payloads, rules
from gaugeflow.operators.entities import FLOOD_AREAS, READINGS, STATIONS, WARNINGS
from tests.build import (
    at,
    make_delivered_item,
    make_df,
    make_message,
    make_messages_df,
    make_reading_item,
    make_station_item,
    format_timestamp,
    collect_tuples,
)


def make_warning_item(flood_id, severity, changed_at, delivered=at()):
    changed_text = changed_at and format_timestamp(changed_at)
    fields = {
        "warning_uri": flood_id,
        "severity": severity,
        "time_message_changed": changed_text,
    }
    return make_delivered_item(delivered, **fields)


def test_extracts_items_only_from_well_formed_responses_with_items_array(spark):
    # The malformed payloads are synthetic test data.
    malformed = [
        None,
        b"",
        b"\xff",
        "{}",
        '{"items": {"value": 1}}',
        '{"items": [{"value": 1}, {"va',
    ]
    messages = [make_message("water-levels", payload) for payload in malformed]
    messages += [
        make_message("water-levels", [{"value": 1.5}, None, 7, {"value": "2"}])
    ]
    messages += [make_message("Water-Levels", [{"value": 9}])]
    items = READINGS.items(payloads.to_bronze(make_messages_df(spark, *messages)))
    assert collect_tuples(items, "item_pos", "level_value") == [
        (0, 1.5),
        (1, None),
        (2, None),
        (3, None),
    ]


def test_deduplication_keeps_latest_valid_reading(spark):
    rows = [
        make_reading_item("A", at(), 2.0, delivered=at(days=1)),
        make_reading_item(
            "A", at(), 3.0, delivered=at(days=1), date_time="2025-01-01T01:00:00+01:00"
        ),
        make_reading_item(
            "A", at(), 4.0, delivered=at(days=1), topic="historical-readings"
        ),
        make_reading_item("A", at(), 1.0, delivered=at(), station_uri="A"),
        make_reading_item("A", at(), -999.0, delivered=at(days=2)),
    ]
    current_df = READINGS.current(make_df(spark, schemas.READING_ITEMS, rows * 2))
    assert collect_tuples(current_df, *schemas.READING_COLUMNS) == [("A", at(), 3.0)]


def test_each_reading_is_valid_or_lists_all_violations(spark):
    rows = [
        make_reading_item("A", at(), level)
        for level in (-10.0, 50.0, 50.01, float("nan"))
    ]
    items = make_df(
        spark, schemas.READING_ITEMS, [*rows, make_delivered_item(station_uri="id/")]
    )
    assert READINGS.valid(items).count() == 2
    assert collect_tuples(READINGS.invalid(items), "violations") == [
        ("level_out_of_range",),
        ("level_out_of_range",),
        ("station_missing,time_invalid,level_missing",),
    ]


def test_quarantined_station_preserves_raw_values(spark):
    items = make_df(
        spark, schemas.STATION_ITEMS, [make_station_item("A", lat=91.0, town=" mill ")]
    )
    actual = collect_tuples(STATIONS.invalid(items), "town", "violations")
    assert actual == [(" mill ", "latitude_out_of_range")]


def test_column_type_mismatch_raises(spark):
    with pytest.raises(TypeError, match="declared as double, found string"):
        rules.filter_valid_rows(
            make_df(spark, "level string", [("1",)]),
            [rules.FieldRule("level", "double")],
        )


def test_split_treats_null_predicate_as_invalid(spark):
    valid_df, invalid_df = rules.split(
        make_df(spark, "level int", [(1,), (-1,), (None,)]), col("level") > 0
    )
    assert (collect_tuples(valid_df), collect_tuples(invalid_df)) == (
        [(1,)],
        [(None,), (-1,)],
    )


def test_stale_version_does_not_overwrite_newer_warning(spark):
    rows = [
        make_warning_item("W", "Flood Warning", at(hours=2)),
        make_warning_item("W", "Flood Alert", at(hours=1), delivered=at(days=1)),
        make_warning_item("W", "Flood Alert", None, delivered=at(days=2)),
        make_warning_item("W", "flood alert", at(hours=3)),
    ]
    current_df = WARNINGS.current(make_df(spark, schemas.WARNING_ITEMS, rows))
    assert collect_tuples(current_df, "severity") == [("Flood Warning",)]


def test_area_nulls_are_not_filled_from_earlier_versions(spark):
    rows = [
        make_delivered_item(area_uri="a", county="Old"),
        make_delivered_item(area_uri="id/a", river_name=" wend"),
    ]
    current_df = FLOOD_AREAS.current(make_df(spark, schemas.AREA_ITEMS, rows))
    assert collect_tuples(current_df, "area_id", "county", "river_name") == [
        ("a", None, "WEND")
    ]


def test_active_warnings_exclude_stood_down_and_expired(spark):
    now = at(days=2)
    rows = [
        make_warning_item("active", "Flood Alert", at(), delivered=at(days=1)),
        make_warning_item("active", "Stood Down", at(days=3), delivered=at(days=3)),
        make_warning_item(
            "forgotten", "Flood Alert", at(), delivered=at(days=1, seconds=-1)
        ),
        make_warning_item("over", "Stood Down", at(hours=1), delivered=at(days=1)),
        make_warning_item("over", "Flood Alert", at(), delivered=now),
    ]
    active_df = lookups.get_active_warnings(
        make_df(spark, schemas.WARNING_ITEMS, rows), now
    )
    assert collect_tuples(active_df, "flood_id", "last_seen") == [
        ("active", at(days=1))
    ]


def test_time_travel_uses_delivery_time(spark):
    rows = [
        make_reading_item("A", at(), 1.0, delivered=at(days=1)),
        make_reading_item("A", at(), 2.0, delivered=at(days=2)),
        make_reading_item("B", at(), 1.0, delivered=at(days=2)),
    ]
    snapshot_df = lookups.get_snapshot_as_of(
        READINGS, make_df(spark, schemas.READING_ITEMS, rows), at(days=1)
    )
    assert collect_tuples(snapshot_df, "station_id", "water_level") == [("A", 1.0)]


def test_station_without_id_counts_toward_sample_limit(spark):
    first, *others = (
        make_station_item(name, type_uris=["x/SingleLevel"])
        for name in ("A", "", *"BC")
    )
    stations = make_df(spark, schemas.STATION_ITEMS, [first, first, *others])
    items = make_df(
        spark,
        schemas.READING_ITEMS,
        [make_reading_item(name, at(), 1.0) for name in "ABC"],
    )
    history_df = lookups.sample_history(
        READINGS.current(items), stations, date(2025, 1, 31)
    )
    assert collect_tuples(history_df, "station_id") == [("A",), ("B",)]
