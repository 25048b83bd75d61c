"""Tests that data quality checks and validators detect injected defects."""

import pytest
from pyspark.sql.functions import col, lit

from gaugeflow import schemas
from gaugeflow.config import BronzeLimits, GoldLimits, Quality, SilverLimits
from gaugeflow.operators import checks, payloads, validation
from gaugeflow.operators.entities import READINGS, STATIONS
from gaugeflow.plans import gold, layers, quality, silver
from gaugeflow.streaming.bronze import land_available
from tests.build import (
    READINGS_DDL,
    at,
    make_df,
    make_message,
    make_messages_df,
    make_reading_item,
    make_station_item,
    collect_tuples,
)


def collect_check_results(report_df):
    return {
        name: result
        for name, *result in collect_tuples(
            report_df, "check_name", "observed", "status"
        )
    }


def test_bronze_check_thresholds_are_inclusive(spark):
    # Synthetic payloads with one null, one duplicate and one malformed value.
    bodies = [None, "1", "1", '{"cut', *map(str, range(2, 8))]
    messages_df = make_messages_df(
        spark, *(make_message("stations", body, at(minutes=-30)) for body in bodies)
    )
    thresholds = BronzeLimits(min_records_per_hour=10, volume_hours=3)
    assert collect_check_results(
        checks.bronze_checks(messages_df, at(), thresholds)
    ) == {
        "nulls": [1, "PASS"],
        "duplicates": [1, "FAIL"],
        "format": [1, "FAIL"],
        "source": [0, "PASS"],
        "volume": [2, "FAIL"],
        "freshness": [0, "PASS"],
    }


def test_silver_checks_count_each_defect_type(spark):
    rows = (
        [("A", at(), 1.0)] * 3
        + [(None, at(), None)] * 2
        + [("B", at(days=2), float("nan"))]
    )
    readings_df = make_df(spark, READINGS_DDL, rows)
    stations_df = make_df(spark, "station_id string", ["A"])
    report_df = checks.reading_checks(
        "t", readings_df, stations_df, SilverLimits(min_records_per_day=5)
    )
    assert collect_check_results(report_df) == {
        "null_station_id": [2, "FAIL"],
        "null_reading_datetime": [0, "PASS"],
        "null_water_level": [2, "FAIL"],
        "duplicates": [2, "FAIL"],
        "range": [1, "FAIL"],
        "references": [1, "FAIL"],
        "volume": [2, "FAIL"],
    }
    summary = silver.validate_readings(readings_df).first()
    assert (summary.duplicate_keys, summary.surplus_rows, summary.warning_count) == (
        2,
        3,
        4,
    )


def test_empty_readings_pass_checks_but_fail_validation(spark):
    empty_df = make_df(spark, READINGS_DDL, [])
    report_df = checks.reading_checks("t", empty_df, empty_df)
    assert (
        collect_tuples(report_df, "record_count", "error_count", "status")
        == [(0, 0, "PASS")] * 7
    )
    with pytest.raises(silver.EmptyTable):
        silver.validate_readings(empty_df)


def test_gold_checks_detect_corruption_and_raise_only_with_fail_on_error(spark, lake):
    readings = [make_reading_item("A", at(), 1.5)]
    silver.store_entity(
        lake, STATIONS, make_df(spark, schemas.STATION_ITEMS, [make_station_item("A")])
    )
    silver.store_entity(lake, READINGS, make_df(spark, schemas.READING_ITEMS, readings))
    gold.build_gold(lake)
    strict_config = Quality(
        gold=GoldLimits(station_count_range=(1, 1)), fail_on_error=True
    )
    quality.check_layer(lake, "gold", strict_config)

    invalid_columns = {
        "station_key": lit("stray"),
        "risk_score": lit(None).cast("double"),
    }
    lake.fact_water_levels.append(
        lake.fact_water_levels.read().withColumns(invalid_columns)
    )
    lake.dim_stations.append(lake.dim_stations.read())
    assert collect_check_results(quality.check_layer(lake, "gold")) == {
        "nulls": [50, "FAIL"],
        "dimension_keys": [1, "FAIL"],
        "references": [1, "FAIL"],
        "aggregation": [1, "FAIL"],
        "avg_risk_score": [50, "PASS"],
        "station_count": [2, "FAIL"],
    }
    with pytest.raises(
        quality.QualityCheckError, match="fact_daily_summary.aggregation"
    ):
        quality.check_layer(lake, "gold", strict_config)
    assert lake.quality_log.read().count() == 3 * 6


def test_fail_on_error_stops_pipeline_before_downstream_layers(lake, broker, send):
    send(make_message("water-levels", None))
    with pytest.raises(quality.QualityCheckError, match="bronze checks failed"):
        layers.run_pipeline(lake, broker, Quality(fail_on_error=True))
    assert not lake.silver(READINGS).exists()


def test_date_range_check_ignores_other_dates_but_flags_stale_topic(lake, broker, send):
    send(make_message("stations", None), make_message("flood-areas", "{}"))
    send(make_message("stations", "{}", at(days=40)))
    land_available(lake, broker)
    today = at(days=40).date()
    report_df = quality.check_layer(
        lake, "bronze", as_of=at(days=40), dates=(today, today)
    )
    assert collect_check_results(report_df.filter("table_name = 'stations'"))[
        "nulls"
    ] == [0, "PASS"]
    assert collect_check_results(report_df.filter("table_name = 'flood-areas'")) == {
        "freshness": [1, "FAIL"]
    }


def test_quarantine_applies_custom_rule_to_any_table(spark, lake):
    levels_df = make_df(spark, "level double", [(1.0,), (-1.0,), (None,)])
    assert collect_tuples(
        quality.quarantine(lake, "levels", levels_df, col("level") > 0)
    ) == [(1.0,)]
    assert collect_tuples(lake.custom_quarantine("levels").read()) == [(None,), (-1.0,)]


def test_warning_validation_reports_first_failure_and_treats_null_fields_as_present(
    spark,
):
    cases = [
        ({"floodArea": {"@id": "x/inner"}}, "missing_id"),
        ("text", "missing_id"),
        ({"@id": "x/1", "Severity": "Flood Alert"}, "missing_severity"),
        ({"@id": "x/1", "severity": "Alert"}, "missing_flood_area"),
        ({"@id": "x/1", "severity": None, "floodArea": {}}, "invalid_severity"),
        ({"@id": None, "severity": "Flood Alert", "floodArea": None}, "valid"),
    ]
    messages_df = make_messages_df(
        spark, make_message("flood-warnings", [item for item, _ in cases])
    )
    verdicts_df = validation.warning_verdicts(payloads.to_bronze(messages_df))
    assert collect_tuples(verdicts_df, "item_pos", "verdict") == list(
        enumerate(verdict for _, verdict in cases)
    )


def test_schema_drift_counts_added_and_missing_fields_in_object_items(spark):
    complete_item = dict.fromkeys(schemas.READING_ITEM_SCHEMA)
    drifted_item = {"Value" if key == "value" else key: 1 for key in complete_item}
    messages_df = make_messages_df(
        spark,
        make_message(
            "water-levels", [complete_item, drifted_item, drifted_item, None, 5]
        ),
    )
    drift_df = validation.schema_drift(payloads.to_bronze(messages_df)).drop(
        "topic", "broker_date"
    )
    assert collect_tuples(drift_df) == [
        ("Value", "ADDED", 2, 3),
        ("value", "MISSING", 2, 3),
    ]


def test_summaries_match_within_tolerance_or_when_both_null(spark):
    stored_means = {"close": 1.0, "far": 1.0, "null": None, "nulls": None, "old": 1.0}
    recomputed_means = {
        "close": 1.01,
        "far": 1.011,
        "null": 1.0,
        "nulls": None,
        "new": 1.0,
    }
    summary_dfs = (
        make_df(
            spark,
            schemas.FACT_DAILY_SUMMARY,
            [(key, 1, 1, mean) for key, mean in means.items()],
        )
        for means in (stored_means, recomputed_means)
    )
    findings = dict(
        collect_tuples(
            validation.find_summary_mismatches(*summary_dfs), "station_key", "finding"
        )
    )
    assert findings == {
        "far": "MISMATCH",
        "null": "MISMATCH",
        "new": "MISSING",
        "old": "EXTRA",
    }
