"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql.functions import explode, lit, sequence

from gaugeflow import schemas
from gaugeflow.operators import (
    archives,
    completeness,
    dashboards,
    facts,
    history,
    measures,
    summaries,
    views,
)
from gaugeflow.operators.entities import READINGS, STATIONS
from gaugeflow.operators.star import StarSchema
from gaugeflow.operators.travel_times import travel_times
from gaugeflow.plans import silver
from tests.build import (
    READINGS_DDL,
    at,
    make_delivered_item,
    make_df,
    make_reading_item,
    make_station_item,
    format_timestamp,
    collect_tuples,
)

PERIODS_DDL = "flood_id string, severity string, river_name string, start timestamp, end timestamp"


def approx_rows(*rows):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


@pytest.fixture(scope="module")
def star(spark):
    """Build a star schema with three stations.

    A and B share a name, are high risk above 1 m and score 25 per metre. C has no scale.
    """
    attributes = {
        "station_name": "MILL",
        "river_name": "WEND",
        "region": "North",
        "longitude": 1.0,
    }
    scale = {"typical_low": 0.0, "typical_high": 1.0, "max_on_record_value": 4.0}
    station_rows = [
        {"station_key": name, "latitude": 50.1, **attributes, **scale} for name in "AB"
    ]
    station_rows.append(
        {**attributes, "station_key": "C", "station_name": "WEIR", "latitude": -0.1}
    )
    stations = make_df(spark, schemas.DIM_STATIONS, station_rows)
    rows = [
        ("A", 0, 1.0),
        ("A", 22, 2.0),
        ("A", 25, 3.0),
        ("B", 0, 0.0),
        ("C", 60, 9.0),
    ]
    readings = make_df(
        spark, READINGS_DDL, [(name, at(hours=h), level) for name, h, level in rows]
    )
    levels = facts.build_water_level_fact(readings, stations)
    return StarSchema(
        dim_stations=lambda: stations,
        fact_water_levels=lambda: levels,
        fact_daily_summary=lambda: facts.build_daily_summary(levels),
        fact_flood_events=lambda: facts.detect_flood_events(levels, stations),
    )


def test_volatility_is_computed_across_days_and_same_name_stations(star):
    actual = collect_tuples(star.view(views.STATION_PERFORMANCE))
    assert [row[4:] for row in actual] == approx_rows(
        (4, 1.5, 3.0, (5 / 3) ** 0.5, 37.5, 2), (1, 9.0, 9.0, None, None, 0)
    )


def test_aggregates_by_station_region_and_grid_cell(star):
    first_date = date(2025, 1, 1)
    last_date = date(2025, 1, 2)
    station_a_summary, _, _ = collect_tuples(summaries.station_summaries(star))
    assert station_a_summary[4:] == (first_date, last_date, 2, 3, 1, 2, 3, 2, 1, 3)
    assert collect_tuples(summaries.risk_metrics(star)) == [
        ("North", 2025, 1, 3, 1, 5, 40.0, 37.5)
    ]
    cells = collect_tuples(dashboards.station_grid(star))
    assert cells == [(-1, 4, 1, 1, 0, None), (200, 4, 2, 4, 2, 37.5)]


def test_ongoing_outage_reduces_completeness(spark):
    names = "0123456789"
    stations = make_df(
        spark, "station_id string, period_seconds int", [(n, 86400) for n in names]
    )
    rows = [
        *((name, at(), 1.0) for name in names),
        ("0", at(days=1), 1.0),
        ("0", at(days=3), 1.0),
    ]
    readings = make_df(spark, READINGS_DDL, rows)
    daily_rows = collect_tuples(
        completeness.daily_completeness(readings, stations, date(2025, 1, 4))
    )
    assert [row[1:] for row in daily_rows] == [
        (10, 10, 100, True),
        (10, 1, 10, False),
        (10, 0, 0, False),
    ]


def test_warning_ends_at_first_inactive_version(spark):
    severity_histories = {
        "down": ["Flood Alert", *["Stood Down"] * 2],
        "typo": ["Flood Alert", "Alert"],
    }
    versions = [
        make_delivered_item(
            warning_uri=uri,
            severity=severity,
            time_message_changed=format_timestamp(at(hours=hour)),
        )
        for uri, severities in severity_histories.items()
        for hour, severity in zip((0, 1, 9), severities)
    ]
    actual = history.warning_lifecycles(make_df(spark, schemas.WARNING_ITEMS, versions))
    assert collect_tuples(actual, "end_reason", "ended_at") == [
        ("STOOD_DOWN", at(hours=1)),
        ("UNKNOWN_SEVERITY", at(hours=1)),
    ]


def test_legacy_row_replaces_live_row_only_if_inserted_later(spark, lake):
    live_items = [
        make_reading_item(name, at(), 1.0, delivered=at(days=1)) for name in "AB"
    ]
    silver.merge_items(
        lake, READINGS, make_df(spark, schemas.READING_ITEMS, live_items)
    )
    legacy_rows = [
        (1, "A", at(), 2.0, None, at()),
        (2, "B", at(), 2.0, None, at(days=2)),
    ]
    legacy_items = archives.database_items(
        make_df(spark, schemas.LEGACY_READINGS, legacy_rows)
    )
    silver.merge_items(lake, READINGS, legacy_items)
    assert collect_tuples(
        lake.silver(READINGS).read(), "station_id", "water_level"
    ) == [("A", 1), ("B", 2)]


def test_station_readings_are_deduplicated_per_measure(spark):
    rows = [
        ("m/up", 0, 1.0),
        ("m/up", 0, 1.5),
        ("down", 0, 7.0),
        ("up", 400, 2.0),
        (None, 0, 3.0),
    ]
    items = [
        make_reading_item("A", at(days=day), level, measure_uri=uri)
        for uri, day, level in rows
    ]
    declared_measures = [None, ("x/up", 900, "m"), ("y/up", 60, "ft")]
    stations = make_df(
        spark,
        schemas.STATION_ITEMS,
        [make_station_item("A", measure_list=declared_measures)],
    )
    items_df = make_df(spark, schemas.READING_ITEMS, items)
    series = measures.measure_series(READINGS, items_df, STATIONS.current(stations))
    columns = ("measure_id", "water_level", "level_change", "is_declared", "unit_name")
    assert collect_tuples(series, *columns) == [
        ("UNKNOWN", 3.0, None, False, None),
        ("down", 7.0, None, False, None),
        ("up", 1.5, None, True, "m"),
        ("up", 2.0, 0.5, True, "m"),
    ]


@pytest.mark.usefixtures("either_join")
def test_travel_times_detect_lag_and_exclude_constant_series(spark):
    delays = {"A": 0, "B": 5, "C": -12, "other river": 0, "flat": None}
    gauges = make_df(spark, "station_id string, delay int", delays.items())
    readings = gauges.withColumn(
        "hour", explode(sequence(lit(0), lit(199)))
    ).selectExpr(
        "station_id",
        "timestamp_seconds(hour * 3600 + 60) AS reading_datetime",
        "coalesce(sin(pow(hour - delay, 2)), 0.3) AS water_level",
    )
    stations = gauges.selectExpr(
        "station_id", "string(station_id = 'other river') AS river_name"
    )
    actual = (
        travel_times(readings, stations).filter("station_a = 'A'").drop("river_name")
    )
    assert collect_tuples(actual) == approx_rows(
        ("A", "B", 5, 1.0, 195), ("A", "C", -12, 1.0, 188)
    )
