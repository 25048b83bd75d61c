"""Test the segmented time-series operators against plain Python reference implementations."""

from itertools import pairwise
from statistics import linear_regression, mean, stdev

import pytest
from pyspark.sql.functions import col, floor, when

from gaugeflow.functions.times import DAY, HOUR
from gaugeflow.operators import completeness, faults, features, series, statistics
from tests.build import (
    READINGS_DDL,
    at,
    make_df,
    random_series,
    make_series_df,
    collect_tuples,
)


def approx_tuple(*values):
    return tuple(
        None if value is None else pytest.approx(value, rel=1e-9, abs=1e-11)
        for value in values
    )


def stdev_or_none(levels):
    return stdev(levels) if len(levels) > 1 else None


@pytest.mark.parametrize("offsets", [(-1,), (2,), (-3, -1, 1)])
def test_lag_lead_matches_unsegmented_series(spark, offsets):
    stations = random_series(seed=1)
    expected = [
        (
            name,
            *row,
            *(
                dict(enumerate(rows)).get(index + offset, (None,))[0]
                for offset in offsets
            ),
        )
        for name, rows in stations.items()
        for index, row in enumerate(rows)
    ]
    offset_columns = {
        f"near_{index}": ("reading_datetime", offset)
        for index, offset in enumerate(offsets)
    }
    readings = make_series_df(spark, stations)
    actual = series.with_lag_lead(
        readings, "station_id", "reading_datetime", offset_columns
    )
    assert collect_tuples(actual) == expected


def test_centred_window_includes_two_rows_on_each_side(spark):
    stations = random_series(seed=2)
    actual = iter(
        collect_tuples(features.centred_features(make_series_df(spark, stations)))
    )
    for rows in stations.values():
        levels = [level for _, level in rows]
        for index, (timestamp, level) in enumerate(rows):
            row = next(actual)
            window_levels = levels[max(0, index - 2) : index + 3]
            lag_features = (
                (levels[index - 1], level - levels[index - 1])
                if index
                else (None, None)
            )
            assert row[3:7] == approx_tuple(
                *lag_features, mean(window_levels), stdev_or_none(window_levels)
            )
            assert row[7:10] == (
                timestamp.hour,
                timestamp.isoweekday() % 7 + 1,
                timestamp.weekday() > 4,
            )
    assert next(actual, None) is None


@pytest.mark.parametrize("span", [3 * HOUR, 10 * DAY])
def test_trailing_window_bounds_are_inclusive(spark, span):
    stations = random_series(seed=3)
    actual = iter(
        collect_tuples(
            features.trailing_features(make_series_df(spark, stations), span)
        )
    )
    for rows in stations.values():
        for index, (timestamp, level) in enumerate(rows):
            window_levels = [
                value for time, value in rows if timestamp - span <= time <= timestamp
            ]
            change = level - rows[index - 1][1] if index else None
            assert next(actual)[3:] == approx_tuple(
                change,
                len(window_levels),
                mean(window_levels),
                stdev_or_none(window_levels),
            )
    assert next(actual, None) is None


def test_rolling_stddev_is_exactly_zero_for_constant_levels_after_volatile_period(
    spark,
):
    volatile_rows = [
        ("A", at(minutes=minute), 49.9 - minute % 7 * 8.37) for minute in range(600)
    ]
    constant_rows = [("A", at(hours=14, minutes=minute), 0.1) for minute in range(9)]
    readings = make_df(spark, READINGS_DDL, volatile_rows + constant_rows)
    is_target_row = col("reading_datetime") == constant_rows[5][1]
    assert (
        features.trailing_features(readings)
        .filter(is_target_row)
        .first()
        .trailing_std_3h
        == 0
    )
    assert (
        features.centred_features(readings).filter(is_target_row).first().rolling_std_3h
        == 0
    )


def test_hourly_levels_interpolate_only_short_gaps(spark):
    levels = {30: 0.0, 150: 4.0, 180: 1.0, 540: 7.0, 901: 9.0, 1320: 5.0}
    rows = [("A", at(minutes=minute), level) for minute, level in levels.items()]
    actual = collect_tuples(features.hourly_levels(make_df(spark, READINGS_DDL, rows)))
    expected = {1: 1, 2: 3, **{hour: hour - 2 for hour in range(3, 10)}, 22: 5}
    assert [row[1] for row in actual] == [at(hours=hour) for hour in expected]
    assert tuple(row[2] for row in actual) == approx_tuple(*expected.values())
    assert [row[1].hour for row in actual if not row[3]] == [3, 9, 22]


@pytest.mark.parametrize(("max_gap", "min_rows"), [(DAY, 1), (DAY, 3), (45 * DAY, 2)])
def test_consecutive_runs_match_unsegmented_series(spark, max_gap, min_rows):
    stations, expected = random_series(seed=4), []
    for name, rows in stations.items():
        runs = [[rows[0]]]
        for previous, row in pairwise(rows):
            if row[1] // 1 != previous[1] // 1 or row[0] - previous[0] > max_gap:
                runs.append([])
            runs[-1].append(row)
        expected += [
            (name, run[0][0], run[-1][0], len(run), max(level for _, level in run))
            for run in runs
            if len(run) >= min_rows and run[0][1] >= 0
        ]
    level_bucket = when(col("water_level") >= 0, floor("water_level"))
    readings = make_series_df(spark, stations)
    actual = series.find_consecutive_runs(
        readings, *readings.columns, level_bucket, max_gap, min_rows
    )
    assert collect_tuples(actual) == expected


def test_sensor_stuck_for_weeks_is_reported_as_single_run(spark):
    readings = make_df(
        spark, READINGS_DDL, [("A", at(days=day), 0.4) for day in range(60)]
    )
    assert collect_tuples(faults.stuck_sensors(readings)) == [
        ("A", at(), at(days=59), 59 * 24.0, 60, 0.4)
    ]


def test_spike_detection_ignores_sustained_level_changes(spark):
    levels = [1.0, 3.0, 1.0, 1.0, 3.0, 3.0, 1.0, 3.0, 3.0]
    rows = [("A", at(hours=hour), level) for hour, level in enumerate(levels)]
    spikes = faults.level_spikes(make_df(spark, READINGS_DDL, rows))
    assert collect_tuples(spikes, "reading_datetime", "jump") == [
        (at(hours=1), 2.0),
        (at(hours=6), -2.0),
    ]


def test_zero_variance_station_has_no_anomalies(spark):
    rows = [(name, at(hours=hour), 0.1) for name in "AB" for hour in range(30)]
    readings = make_df(
        spark, READINGS_DDL, [*rows, ("B", at(days=9), 5.0), ("C", at(), 9.0)]
    )
    assert collect_tuples(
        faults.level_anomalies(readings), "station_id", "water_level"
    ) == [("B", 5.0)]


def test_empty_periods_have_zero_count(spark):
    readings = make_df(
        spark, READINGS_DDL, [("A", at(hours=hour), 1.0) for hour in (0, 23, 48)]
    )
    counts = series.counts_per_period(readings, "reading_datetime", DAY)
    assert collect_tuples(counts) == [(at(), 2), (at(days=1), 0), (at(days=2), 1)]
    assert series.counts_per_period(
        readings.limit(0), "reading_datetime", DAY
    ).isEmpty()


def test_missing_day_is_reported_as_gap_and_reduces_completeness(spark):
    stations = make_df(
        spark, "station_id string, period_seconds int", [("A", 43200), ("B", None)]
    )
    rows = [(name, at(hours=hour), 1.0) for name in "AB" for hour in (0, 12, 48)]
    readings = make_df(spark, READINGS_DDL, rows)
    gaps = completeness.reading_gaps(readings, stations)
    assert collect_tuples(gaps) == [("A", at(hours=12), at(hours=48), 43200, 2)]
    daily_df = completeness.daily_completeness(readings, stations, at(hours=72).date())
    assert [row[1:3] for row in collect_tuples(daily_df)] == [(1, 1), (1, 0), (1, 0)]


def test_projections_are_fitted_on_consecutive_hours_only(spark):
    levels = {hour: 1 + hour * 37 % 11 / 10 for hour in range(60) if hour % 9}
    rows = [("A", at(hours=hour, minutes=30), level) for hour, level in levels.items()]
    rows += [("A", at(hours=hour), 9.0) for hour in levels]
    rows += [("flat", at(hours=hour), 1.0) for hour in range(60)]
    rows += [("sparse", at(hours=2 * hour), float(hour)) for hour in range(40)]
    pairs = [
        (level, levels[hour + 1])
        for hour, level in levels.items()
        if hour + 1 in levels
    ]
    slope, intercept = linear_regression(*zip(*pairs))

    expected, level = [], levels[59]
    for horizon in range(1, 7):
        level = intercept + slope * level
        expected.append(
            ("A", horizon, at(hours=59 + horizon), pytest.approx(level), len(pairs))
        )
    assert (
        collect_tuples(
            statistics.project_hourly_levels(make_df(spark, READINGS_DDL, rows))
        )
        == expected
    )
