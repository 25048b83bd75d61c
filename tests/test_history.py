"""Tests for station version history, reading revisions and warning lifecycles."""

from gaugeflow import schemas
from gaugeflow.operators import history
from tests.build import (
    at,
    make_delivered_item,
    make_df,
    make_reading_item,
    make_station_item,
    format_timestamp,
    collect_tuples,
)


def test_station_history_adds_version_per_change_including_reverts(spark):
    towns = [(0, "Ash"), (1, " ash "), (30, "Oak"), (30, None), (31, None), (90, "Ash")]
    items = [
        make_station_item("A", town=town, delivered=at(days=day)) for day, town in towns
    ]
    items.append(
        make_station_item("A", town="Nowhere", lat=99.0, delivered=at(days=60))
    )
    versions_df = history.station_history(
        make_df(spark, schemas.STATION_ITEMS, items * 2)
    )
    assert collect_tuples(versions_df, "valid_from", "valid_until", "town") == [
        (at(), at(days=30), "ASH"),
        (at(days=30), at(days=90), None),
        (at(days=90), None, "ASH"),
    ]


def test_reading_revisions_exclude_invalid_and_reverted_changes(spark):
    levels_by_station = {
        "revised": [1.0, 3.0, 2.0],
        "restored": [1.0, 2.0, 1.0],
        "spoilt": [1.0, -999.0],
    }
    items = [
        make_reading_item(station_id, at(), level, delivered=at(days=day))
        for station_id, levels in levels_by_station.items()
        for day, level in enumerate(levels)
    ]
    revisions_df = history.reading_revisions(
        make_df(spark, schemas.READING_ITEMS, items)
    )
    assert collect_tuples(revisions_df) == [
        (at(), "revised", 1.0, 2.0, at(), at(days=2))
    ]


def test_warning_lifecycles_use_event_time_order(spark):
    severities_by_warning = {
        "ended": ["Flood Alert", "Flood Warning", "Flood Warning", "Stood Down"],
        "never in force": ["Stood Down", None],
        "revived": ["Severe Flood Warning", "Stood Down", "Flood Alert"],
    }
    items = [
        make_delivered_item(
            warning_uri=uri,
            severity=severity,
            time_message_changed=format_timestamp(at(hours=hour)),
        )
        for uri, severities in severities_by_warning.items()
        for hour, severity in reversed(list(enumerate(severities)))
    ]
    assert collect_tuples(
        history.warning_lifecycles(make_df(spark, schemas.WARNING_ITEMS, items * 2))
    ) == [
        (
            "ended",
            4,
            at(),
            "Flood Alert",
            "Flood Warning",
            1.0,
            at(hours=3),
            "STOOD_DOWN",
        ),
        (
            "revived",
            3,
            at(),
            "Severe Flood Warning",
            "Severe Flood Warning",
            0.0,
            None,
            None,
        ),
    ]
