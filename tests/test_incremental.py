"""Tests that incremental merges and refreshes match a full rebuild without unnecessary rewrites."""

import random
from datetime import date

import pytest

from gaugeflow import schemas
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import features
from gaugeflow.operators.entities import READINGS, STATIONS
from gaugeflow.plans import gold, layers, silver
from gaugeflow.streaming.bronze import land_available
from tests.build import (
    at,
    make_df,
    make_reading_item,
    make_station_item,
    make_station_message,
    collect_tuples,
)
from tests.compare import assert_same_rows, list_data_files
from tests.work import measured


@pytest.fixture
def merge(spark, lake):
    """Return a function that upserts (station, timestamp, level) readings into silver."""

    def upsert_readings(*readings, **lineage):
        items = [make_reading_item(*reading, **lineage) for reading in readings]
        return silver.merge_items(
            lake, READINGS, make_df(spark, schemas.READING_ITEMS, items)
        )

    return upsert_readings


def upsert_stations(lake, *station_ids):
    items_df = make_df(
        lake.spark,
        schemas.STATION_ITEMS,
        [make_station_item(station_id) for station_id in station_ids],
    )
    silver.merge_items(lake, STATIONS, items_df)


def list_table_files(*tables):
    return {path for table in tables for path in list_data_files(table.path)}


def assert_gold_matches_full_rebuild(lake):
    rebuilt_lake = Lakehouse.scratch(lake.spark)
    gold.write_star_schema(
        rebuilt_lake,
        lake.silver(READINGS).read(),
        gold.build_station_dimension_from_silver(lake),
    )
    for table, expected_table in zip(lake.star_tables, rebuilt_lake.star_tables):
        assert_same_rows(
            table.read().drop("loaded_at"), expected_table.read().drop("loaded_at")
        )


def assert_features_match_full_rebuild(lake):
    expected_df = features.centred_features(lake.silver(READINGS).read())
    assert_same_rows(lake.ml_features.read(), expected_df)


def test_merge_reports_change_kinds_and_preserves_unaffected_partitions(lake, merge):
    merge(("A", at(), 1.0), ("B", at(), 1.0), ("A", at(days=40), 1.0))
    february_files = list_data_files(f"{lake.silver(READINGS).path}/year=2025/month=2")
    merged_df = merge(
        ("A", at(), 1.0), ("B", at(), 2.0), ("C", at(), 3.0), delivered=at(days=2)
    )
    change_kinds = collect_tuples(merged_df, "station_id", "change_kind")
    assert change_kinds == [("A", "UNCHANGED"), ("B", "UPDATED"), ("C", "INSERTED")]
    assert february_files < list_data_files(lake.silver(READINGS).path)

    stale_merge_df = merge(("A", at(), 7.0), delivered=at(days=1))
    assert collect_tuples(stale_merge_df, "water_level", "change_kind") == [
        (1.0, "UNCHANGED")
    ]


def test_merge_of_duplicate_or_stale_records_rewrites_no_files(lake, merge):
    merge(("A", at(), 2.0), kafka_offset=5)
    files_before = list_data_files(lake.silver(READINGS).path)
    merge(("A", at(), 2.0), kafka_offset=5)
    merge(("A", at(), 1.0), kafka_offset=4)
    assert list_data_files(lake.silver(READINGS).path) == files_before


def test_merge_ignores_delivery_older_than_latest_confirmation(lake, merge):
    for offset, level in ((1, 2.0), (3, 2.0), (2, 9.0)):
        merge(("A", at(), level), kafka_offset=offset)
    assert collect_tuples(
        silver.read_confirmed_readings(lake), "water_level", "kafka_offset"
    ) == [(2.0, 3)]
    silver.compact_confirmations(lake)
    assert collect_tuples(
        lake.silver(READINGS).read(), "water_level", "kafka_offset"
    ) == [(2.0, 3)]
    assert lake.confirmations.read().isEmpty()


def test_merge_prefers_incoming_record_on_delivery_order_tie(merge):
    merge(("A", at(), 2.0), kafka_offset=5)
    assert collect_tuples(merge(("A", at(), 1.0), kafka_offset=5), "water_level") == [
        (1.0,)
    ]


def test_merge_skips_staging_for_rows_later_than_all_existing_rows(
    spark, lake, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def make_readings_df(levels):
        items = [
            make_reading_item("A", at(seconds=second), level)
            for second, level in enumerate(levels)
        ]
        return READINGS.valid(make_df(spark, schemas.READING_ITEMS, items))

    table = lake.silver(READINGS)
    levels = [1.0, 9.0] + [3.0] * 100
    table.overwrite(make_readings_df([1.0, 2.0]))
    with measured(spark) as metrics:
        table.merge(
            make_readings_df(levels), READINGS.key, ignoring=schemas.DELIVERY_ORDER
        )
    assert [
        level
        for _, level in collect_tuples(table.read(), "reading_datetime", "water_level")
    ] == levels
    assert metrics.written < 110


def test_failed_layer_run_is_logged_with_error(lake, broker, send):
    send(make_station_message("A"))
    with pytest.raises(silver.EmptyTable):
        layers.run_pipeline(lake, broker, full=True)
    assert collect_tuples(
        lake.layer_runs.read(), "layer", "rows_in", "has_failed", "error"
    ) == [
        ("bronze", 1, False, None),
        ("silver", None, True, "EmptyTable: there are no readings"),
    ]
