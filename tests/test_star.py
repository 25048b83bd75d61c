"""Boundary tests for the star schema's dimensions, facts and views."""

from datetime import date
from statistics import stdev

import pytest

from gaugeflow import schemas
from gaugeflow.operators import dashboards, dimensions, facts, views
from gaugeflow.operators.entities import STATIONS
from gaugeflow.operators.star import StarSchema
from tests.build import READINGS_DDL, at, make_df, make_station_item, collect_tuples


@pytest.fixture
def star_of(spark):
    """Return a factory that builds a star schema from station items and clean readings."""

    def build_star_schema(station_items, reading_rows=()):
        regions = make_df(spark, schemas.CATCHMENT_REGIONS, [("Vale", "North")])
        silver_stations = STATIONS.current(
            make_df(spark, schemas.STATION_ITEMS, station_items)
        )
        stations = dimensions.build_station_dimension(silver_stations, regions)
        readings = make_df(spark, READINGS_DDL, reading_rows)
        levels = facts.build_water_level_fact(readings, stations)
        return StarSchema(
            dim_time=lambda: dimensions.build_date_dimension_from_readings(readings),
            dim_stations=lambda: stations,
            fact_water_levels=lambda: levels,
            fact_daily_summary=lambda: facts.build_daily_summary(levels),
            fact_flood_events=lambda: facts.detect_flood_events(levels, stations),
        )

    return build_star_schema


def test_date_dimension_has_no_gaps_and_is_empty_without_readings(star_of):
    star = star_of([], [("A", at(days=58), 1.0), ("A", at(days=60, hours=23), 1.0)])
    assert collect_tuples(
        star["dim_time"], "time_key", "day_name", "is_weekend", "season"
    ) == [
        (20250228, "Friday", False, "Winter"),
        (20250301, "Saturday", True, "Spring"),
        (20250302, "Sunday", True, "Spring"),
    ]
    assert star_of([])["dim_time"].isEmpty()


def test_risk_category_requires_valid_scale(star_of):
    expected_by_scale = {
        (0.0, 1.0, 3.0): "HIGH",
        (0.0, 1.0, 2.0): "MEDIUM",
        (0.0, 1.0, 1.99): "LOW",
        (2.0, 1.0, 2.0): "UNKNOWN",
        (0.0, float("nan"), 2.0): "UNKNOWN",
        (0.0, 1.0, float("inf")): "UNKNOWN",
        None: "UNKNOWN",
    }
    star = star_of(
        [
            make_station_item(f"S{index}", scale)
            for index, scale in enumerate(expected_by_scale)
        ]
    )
    actual = collect_tuples(star["dim_stations"], "station_key", "flood_risk_category")
    assert [category for _, category in actual] == list(expected_by_scale.values())


def test_risk_flags_use_exclusive_thresholds_and_scores_are_clamped(star_of):
    rows = [
        ("A", at(hours=hour), level) for hour, level in enumerate((-1.0, 0.0, 1.0, 9.0))
    ]
    rows += [("unscaled", at(), 9.0), ("unlisted", at(), 9.0)]
    star = star_of(
        [make_station_item("A", (0.0, 1.0, 4.0)), make_station_item("unscaled", None)],
        rows,
    )
    columns = (
        "station_key",
        "water_level",
        "is_low_risk",
        "is_high_risk",
        "risk_score",
    )
    assert collect_tuples(star["fact_water_levels"], *columns) == [
        ("A", -1.0, 1, 0, 0.0),
        ("A", 0.0, 0, 0, 0.0),
        ("A", 1.0, 0, 0, 25.0),
        ("A", 9.0, 0, 1, 100.0),
        ("unscaled", 9.0, 0, 0, None),
    ]


def test_flood_event_ends_at_normal_reading_or_gap_over_one_day(star_of):
    levels = {
        at(): 1.5,
        at(days=1): 2.0,
        at(days=2, seconds=1): 3.0,
        at(days=3): 1.0,
        at(days=4): 1.9,
    }
    star = star_of(
        [make_station_item("A")], [("A", *reading) for reading in levels.items()]
    )
    columns = ("event_start", "event_duration_hours", "reading_count", "event_severity")
    assert collect_tuples(star["fact_flood_events"], *columns) == [
        (at(), 24.0, 2, "MODERATE"),
        (at(days=2, seconds=1), 0.0, 1, "SEVERE"),
        (at(days=4), 0.0, 1, "MINOR"),
    ]
    count_columns = ("station_count", "total_high_risk_events", "flood_event_count")
    assert collect_tuples(star.view(views.REGIONAL_ANALYSIS), *count_columns) == [
        (1, 4, 3)
    ]


def test_same_name_stations_are_grouped_in_performance_view_but_not_on_map(star_of):
    levels = {
        "A": [0.5, 0.7],
        "B": [2.0, 2.5, 0.1],
        "C": [0.1, 0.1, 0.1],
        "D": [0.1],
        "E": [1.0],
    }
    names = {"A": "mill", "B": " Mill", "C": None, "D": None, "E": "weir"}
    star = star_of(
        [make_station_item(key, station_label=name) for key, name in names.items()],
        [
            (key, at(hours=hour), level)
            for key in levels
            for hour, level in enumerate(levels[key])
        ],
    )
    performance = star.view(views.STATION_PERFORMANCE)
    assert collect_tuples(
        performance, "station_name", "total_readings", "water_level_volatility"
    ) == [
        (None, 4, 0.0),
        ("MILL", 5, pytest.approx(stdev(levels["A"] + levels["B"]))),
        ("WEIR", 1, None),
    ]
    ranking = [row.station_name for row in dashboards.top_stations(star).collect()]
    assert ranking == ["MILL", "WEIR", None]
    assert dashboards.station_map(star).count() == 5


def test_unset_filters_keep_all_rows_and_active_filters_exclude_nulls(star_of):
    coastal_station = make_station_item(
        "A", catchment_name="Vale", type_uris=["x/Station", "x/Coastal"]
    )
    rows = [("A", at(), 1.0), ("A", at(days=1), 1.0), ("B", at(), 1.0)]
    star = star_of([coastal_station, make_station_item("B")], rows)
    filter_date = date(2025, 1, 1)
    assert dashboards.filtered_trends(star).count() == 3
    assert dashboards.filtered_trends(star, station_types=["Coastal"]).count() == 2
    assert (
        dashboards.filtered_trends(
            star, (filter_date, filter_date), regions=["North"]
        ).count()
        == 1
    )
