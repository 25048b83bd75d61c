"""Tests for configurable field validation rules, and for backup and restore."""

from dataclasses import replace

import pytest

from gaugeflow import schemas
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators.entities import READINGS
from gaugeflow.plans import backup, quality, revalidation, silver
from gaugeflow.sources import files
from tests.build import at, make_df, make_reading_item, collect_tuples
from tests.compare import list_data_files

RELAXED_RULES = {"readings": {"water_level": {"range": [-5, 100]}}}


def items(spark, *readings):
    rows = [
        make_reading_item(station_id, at(days=day), level)
        for station_id, day, level in readings
    ]
    return make_df(spark, schemas.READING_ITEMS, rows)


def test_revalidation_releases_quarantined_rows_and_restores_superseded_records(
    spark, lake
):
    items_df = items(
        spark, ("A", 0, 1), ("A", 0, -7), ("B", 0, 60), ("C", 40, -7), ("D", 70, 1)
    )
    silver.store_entity(lake, READINGS, lake.items(READINGS).overwrite(items_df))
    march_files = list_data_files(f"{lake.silver(READINGS).path}/year=2025/month=3")
    lake = Lakehouse(spark, lake.storage, RELAXED_RULES)

    first_run_df = revalidation.revalidate(lake, {READINGS: items_df})
    assert collect_tuples(first_run_df) == [("readings", 2, 1, 2, 1, 1, 1, 3)]
    levels = collect_tuples(lake.silver(READINGS).read(), "station_id", "water_level")
    assert levels == [("A", 1), ("B", 60), ("D", 1)]
    revalidated_files = list_data_files(lake.root)
    assert march_files < revalidated_files
    second_run_df = revalidation.revalidate(lake, {READINGS: items_df})
    assert collect_tuples(second_run_df) == [("readings", 2, 0, 0, 0, 0, 0, 3)]
    assert list_data_files(lake.root) == revalidated_files
    range_checks_df = quality.check_layer(lake, "silver").filter("check_name = 'range'")
    error_counts = dict(collect_tuples(range_checks_df, "table_name", "error_count"))
    assert error_counts == {"silver_readings": 0, "typed_readings": 2}


@pytest.mark.parametrize(
    ("rules", "complaint"),
    [
        ({"reading": {}}, "unknown tables"),
        ({"readings": {"level": {}}}, "no field"),
        ({"readings": {"water_level": {"max": 5}}}, "unknown rules"),
        ({"readings": {"water_level": {"type": "int"}}}, "declared as int"),
    ],
)
def test_invalid_rules_are_rejected(spark, lake, rules, complaint):
    with pytest.raises((TypeError, ValueError), match=complaint):
        Lakehouse(spark, lake.storage, rules)


def test_slice_hours_cannot_change_for_existing_lakehouse(spark, lake):
    with pytest.raises(ValueError, match="slice_hours = 96"):
        Lakehouse(spark, replace(lake.storage, slice_hours=24))


def test_backup_is_restorable_after_later_merge_and_interrupted_backup(
    spark, lake, tmp_path, monkeypatch
):
    table = lake.silver(READINGS)
    backup_path = str(tmp_path / "vault")
    silver.merge_items(lake, READINGS, items(spark, ("A", 0, 1.0), ("A", 45, 1.0)))
    snapshot_rows = collect_tuples(table.read())
    assert backup.create_backup(lake, backup_path, [table]) == 1
    silver.merge_items(lake, READINGS, items(spark, ("A", 0, 2.0)))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "create_text", None)
        backup.create_backup(lake, backup_path, [table])

    restored_lake = Lakehouse.scratch(spark)
    for _ in range(2):
        backup.restore_backup(restored_lake, backup_path)
    assert collect_tuples(restored_lake.silver(READINGS).read()) == snapshot_rows
    assert collect_tuples(
        restored_lake.silver(READINGS).folders.read([(2025, 2, 3)]), "water_level"
    ) == [(1.0,)]
    with pytest.raises(FileNotFoundError, match="only"):
        backup.restore_backup(restored_lake, backup_path, 2)
    with pytest.raises(FileExistsError, match="silver/readings"):
        backup.restore_backup(lake, backup_path)
    with pytest.raises(ValueError, match="apart from"):
        backup.create_backup(lake, f"{lake.root}/vault")
