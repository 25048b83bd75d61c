"""Tests for compaction, clustering and retention."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, when

from gaugeflow import schemas
from gaugeflow.functions.times import month_columns
from gaugeflow.operators.entities import READINGS
from gaugeflow.plans import maintenance
from gaugeflow.sources.tables import Table, monthly_partition_options
from gaugeflow.streaming.runner import FEATURES_READER, GOLD_READER
from tests.build import READINGS_DDL, at, make_df, collect_tuples
from tests.compare import list_data_files
from tests.work import measured


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that writes one reading per timestamp to a table with many small files."""

    def write_readings(timestamps):
        readings_df = make_df(
            spark, READINGS_DDL, [("A", timestamp, 1.0) for timestamp in timestamps]
        )
        ddl = f"{READINGS_DDL}, {schemas.MONTH}"
        table = Table(
            spark,
            str(tmp_path / "readings"),
            ddl,
            **monthly_partition_options("reading_datetime"),
        )
        with_month_df = readings_df.withColumns(month_columns("reading_datetime"))
        table.overwrite(with_month_df, layout=lambda df: df.repartition(6))
        return table

    return write_readings


def test_compaction_preserves_rows_and_is_idempotent(stored):
    table = stored([at(), at(), None, None, at(days=40)] * 10)
    rows_before = collect_tuples(table.read())
    stats = collect_tuples(
        maintenance.compact(table), "month", "rows_after", "files_after"
    )
    assert stats == [(None, 20, 1), (1, 20, 1), (2, 10, 1)]
    assert collect_tuples(table.read()) == rows_before

    compacted_files = list_data_files(table.path)
    maintenance.compact(table)
    assert list_data_files(table.path) == compacted_files


def test_compaction_writes_multiple_files_for_partition_above_target_size(stored):
    table = stored([at(seconds=second) for second in range(40000)])
    partition_bytes = maintenance.file_stats(table).first().bytes
    stats = maintenance.compact(table, target_bytes=partition_bytes // 3 + 1).first()
    assert (stats.files_before, stats.rows_after) == (6, 40000)
    assert 2 <= stats.files_after <= 3


def test_compaction_does_not_shuffle_or_sort_rows(spark, stored):
    table = stored([at(hours=hour) for hour in range(1000)])
    with measured(spark) as metrics:
        maintenance.compact(table)
    assert metrics.shuffled < 100
    with measured(spark) as metrics:
        table.compact({(2025, 1): 1, (2025, 2): 1})
    assert (metrics.shuffled, metrics.memory, metrics.written) == (0, 0, 2000)


def test_retention_cutoffs_use_whole_years():
    leap_day = date(2024, 2, 29)
    layers = ("bronze", "silver", "gold")
    cutoffs = [maintenance.get_retention_cutoff(layer, leap_day) for layer in layers]
    assert cutoffs == [None, date(2022, 2, 28), date(2019, 2, 28)]


@pytest.mark.parametrize("at_the_limit", [[at(days=40)], []])
def test_retention_deletes_expired_rows_without_rewriting_later_partitions(
    stored, at_the_limit
):
    expired = [datetime(2023, 5, 1, tzinfo=UTC), at(), at(days=40, microseconds=-1)]
    retained = [None, *at_the_limit, at(days=70)]
    table = stored(expired + retained)
    march_files = list_data_files(f"{table.path}/year=2025/month=3")

    maintenance.delete_expired_rows(table, at(days=40).date())
    assert collect_tuples(table.read(), "reading_datetime") == [
        (timestamp,) for timestamp in retained
    ]
    remaining_files = list_data_files(table.path)
    assert march_files < remaining_files

    maintenance.delete_expired_rows(table, at(days=40).date())
    assert list_data_files(table.path) == remaining_files


def test_z_order_balances_skewed_key_and_preserves_null_keys(spark, tmp_path):
    station_col = when(col("id") % 3 > 0, col("id") % 97).when(col("id") > 30, 50)
    source = Table(spark, str(tmp_path / "source"), "station bigint, id bigint")
    source.overwrite(spark.range(6000).withColumn("station", station_col))
    target = maintenance.write_z_ordered(
        source, str(tmp_path / "copy"), ["station", "id"], 16
    )
    assert collect_tuples(target.read()) == collect_tuples(source.read())
    rows_per_file = [
        row["count"]
        for row in target.read().groupBy("_metadata.file_name").count().collect()
    ]
    assert len(rows_per_file) == 16
    assert max(rows_per_file) < 2 * 6000 / 16


def test_hash_partitioning_colocates_each_key_even_if_skewed_or_null(spark, tmp_path):
    source_df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, NULL, id % 50) AS station", "id"
    )
    partitioned_df = maintenance.write_hash_partitioned(
        source_df, str(tmp_path / "groups"), "station", groups=4
    ).read()
    assert collect_tuples(partitioned_df, "station", "id") == collect_tuples(source_df)
    assignments = collect_tuples(
        partitioned_df.select("station", "group_no").distinct()
    )
    assert len(assignments) == 51
    assert {group for _, group in assignments} == {0, 1, 2, 3}


def test_storage_report_flags_partitions_needing_compaction(spark, lake):
    for month in (1, 1, 2):
        lake.ml_features.append(
            make_df(spark, schemas.ML_FEATURES, [{"year": 2025, "month": month}])
        )
    columns = ("month", "rows", "files", "needs_compaction")
    assert collect_tuples(maintenance.storage_report(lake), *columns) == [
        (1, 2, 2, True),
        (2, 1, 1, False),
    ]
    maintenance.compact_lakehouse(lake)
    assert collect_tuples(maintenance.storage_report(lake), *columns)[0] == (
        1,
        2,
        1,
        False,
    )


def test_clustered_writes_reject_existing_or_nested_target_paths(stored, tmp_path):
    table = stored([at()])
    with pytest.raises(AnalysisException, match="already exists"):
        maintenance.write_hash_partitioned(table.read(), str(tmp_path), "station_id")
    with pytest.raises(AnalysisException, match="already exists"):
        maintenance.write_z_ordered(table, str(tmp_path), ["station_id"])
    with pytest.raises(ValueError, match="apart from its source"):
        maintenance.write_z_ordered(table, f"{table.path}/copy", ["station_id"])
    assert table.read().count() == 1


def test_change_logs_are_purged_only_after_all_readers_consume_them(spark, lake):
    change_log = lake.change_log(READINGS)
    for day in ("2025-01-01", "2025-01-20"):
        Table(spark, f"{change_log.path}/{day}/run", change_log.ddl).create(
            make_df(spark, change_log.ddl, [(day,)])
        )
    for reader, expected_count in ((FEATURES_READER, 2), (GOLD_READER, 1)):
        lake.note(reader, "2025-01-21")
        maintenance.apply_retention(lake, date(2025, 6, 1))
        assert change_log.read().count() == expected_count
