"""Table storage tests covering which files are rewritten and recovery from interrupted writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from gaugeflow.config import Storage
from gaugeflow.functions.times import month_columns
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.session import run_concurrently
from gaugeflow.sources import scratch
from gaugeflow.sources.evolving import EvolvingTable, SchemaConflictError
from gaugeflow.sources.tables import AppendOnlyTable, Table, monthly_partition_options
from tests.build import at, make_df, collect_tuples
from tests.compare import list_data_files
from tests.work import measured

DDL = "id int, level double, part string"
EXISTING_ROWS = [(1, 1.0, "a"), (2, 2.0, "a"), (3, 3.0, "b"), (4, 4.0, None)]


@pytest.fixture
def table(spark, tmp_path):
    levels_table = Table(spark, str(tmp_path / "levels"), DDL, ("part",))
    levels_table.overwrite(make_df(spark, DDL, EXISTING_ROWS))
    return levels_table


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = Table(spark, str(tmp_path / "absent"), DDL, ("part",)).read()
    assert df.dtypes == make_df(spark, DDL, []).dtypes
    assert df.isEmpty()


def test_lakehouse_rejects_root_with_unrelated_files(spark, tmp_path):
    for _ in range(2):
        Lakehouse(spark, Storage(root=str(tmp_path / "silver")))
    with pytest.raises(FileExistsError, match="not a lakehouse"):
        Lakehouse(spark, Storage(root=str(tmp_path)))


@pytest.mark.parametrize("part", [None, "it's 50%", "a/b=c", "*", "{x}", "zwölf"])
def test_partition_lookup_handles_nulls_and_special_characters(spark, table, part):
    table.append(make_df(spark, DDL, [(9, 1.0, part)]))
    table.upsert(make_df(spark, DDL, [(9, 2.0, part)]), ["id"])
    assert collect_tuples(table.read([(part,)]).filter("id != 4")) == [(9, 2.0, part)]


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, table):
    unaffected_files = list_data_files(table.path) - list_data_files(
        f"{table.path}/part=a"
    )
    table.upsert(
        make_df(spark, DDL, [(2, 9.0, "a"), (5, 5.0, "b")]),
        ["id"],
        is_new=col("id") == 5,
    )
    assert collect_tuples(table.read(), "id", "level") == [
        (1, 1),
        (2, 9),
        (3, 3),
        (4, 4),
        (5, 5),
    ]
    assert unaffected_files < list_data_files(table.path)


def test_upsert_writes_new_rows_once_in_rewritten_partition(spark, table, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    new_rows = [(row_id, 5.0, "a") for row_id in range(5, 105)]
    with measured(spark) as metrics:
        table.upsert(
            make_df(spark, DDL, [(2, 9.0, "a"), *new_rows]),
            ["id"],
            is_new=col("id") > 4,
        )
    assert collect_tuples(table.read([("a",)])) == [
        (1, 1.0, "a"),
        (2, 9.0, "a"),
        *new_rows,
    ]
    assert metrics.written == 2 * 2 + 100


def test_small_upsert_does_not_shuffle_large_target_partition(spark, table, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    initial_rows = [(row_id, row_id / 7, "a") for row_id in range(2000)]
    table.overwrite(make_df(spark, DDL, initial_rows))
    with measured(spark) as metrics:
        table.upsert(make_df(spark, DDL, [(0, 9.0, "a")]), ["id"])
    assert collect_tuples(table.read()) == [(0, 9.0, "a"), *initial_rows[1:]]
    assert metrics.shuffled < 10


@pytest.mark.usefixtures("either_join")
def test_append_new_is_idempotent(spark, table):
    for _ in range(2):
        table.append_new(make_df(spark, DDL, [(1, 9.0, "a"), (5, 5.0, "a")]), ["id"])
    assert collect_tuples(table.read()) == [*EXISTING_ROWS, (5, 5.0, "a")]


def test_time_partitioned_table_reads_by_date_range_or_overlapping_time_range(
    spark, tmp_path
):
    def make_timestamp_df(*timestamps):
        return make_df(spark, "time timestamp", zip(timestamps)).withColumns(
            month_columns("time")
        )

    timestamps = [
        at(microseconds=-1),
        at(),
        at(days=1, microseconds=-1),
        at(days=1),
        at(days=40),
    ]
    ddl = "time timestamp, year int, month int"
    table = Table(
        spark, str(tmp_path / "dated"), ddl, **monthly_partition_options("time")
    )
    table.overwrite(make_timestamp_df(*timestamps))

    def collect_timestamps(df):
        return [timestamp for timestamp, *_ in collect_tuples(df)]

    assert (
        collect_timestamps(table.read_dates((at().date(), at().date())))
        == timestamps[1:3]
    )
    assert (
        collect_timestamps(
            table.read_overlapping(make_timestamp_df(timestamps[0], timestamps[2]))
        )
        == timestamps[:3]
    )
    assert collect_timestamps(table.read_overlapping(make_timestamp_df())) == []


def test_rewrite_can_empty_a_partition(table):
    table.rewrite([("a",), ("b",), ("absent",)], lambda df: df.filter("id = 1"))
    assert collect_tuples(table.read(), "id") == [(1,), (4,)]


def test_early_rewrite_failure_leaves_table_unchanged(table):
    files_before = list_data_files(table.path)
    with pytest.raises(PySparkException):
        table.rewrite([("a",)], lambda df: df.withColumn("level", expr("1 / (id - 2)")))
    assert list_data_files(Path(table.path).parent) == files_before


def test_rewrite_interrupted_during_partition_overwrite_is_recovered(
    spark, table, monkeypatch
):
    def truncate_partition_and_fail(self, *_):
        self.truncate(("a",))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_overwrite_partitions", truncate_partition_and_fail)
        table.upsert(make_df(spark, DDL, [(2, 9.0, "a")]), ["id"])
    assert table.read([("a",)]).isEmpty()

    table.upsert(make_df(spark, DDL, [(2, 7.0, "a")]), ["id"])
    table.recover()
    assert collect_tuples(table.read([("a",)]), "id", "level") == [(1, 1.0), (2, 7.0)]


def test_append_only_table_supports_concurrent_writes(spark, tmp_path):
    log_table = AppendOnlyTable(spark, str(tmp_path / "log"), DDL)
    jobs = [
        lambda row=row: log_table.add(make_df(spark, DDL, [row]))
        for row in EXISTING_ROWS
    ]
    assert [
        collect_tuples(appended_df) for appended_df in run_concurrently(spark, *jobs)
    ] == [[row] for row in EXISTING_ROWS]
    assert collect_tuples(log_table.read()) == EXISTING_ROWS


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = EvolvingTable(spark, str(tmp_path / "evolving"))
    table.append(make_df(spark, "id int", [(1,)]))
    files_before = list_data_files(table.path)
    table.append(make_df(spark, "flag string, ID int", [("good", 2)]))
    with pytest.raises(SchemaConflictError, match="id is stored as int"):
        table.append(make_df(spark, "id string, extra int", [("3", 3)]))
    assert collect_tuples(table.read()) == [(1, None), (2, "good")]
    assert files_before < list_data_files(table.path)


def test_catalog_refresh_discovers_new_partitions(spark, lake, table):
    for _ in range(2):
        assert lake.catalog.register_table(table).count() == 4
    table.append(make_df(spark, DDL, [(5, 5.0, "c")]))
    lake.catalog.refresh(table)
    assert collect_tuples(
        lake.catalog.query("SELECT id FROM levels WHERE part = 'c'")
    ) == [(5,)]
    assert spark.catalog.currentDatabase() == "default"


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch.materialized(make_df(spark, DDL, EXISTING_ROWS)) as df:
        assert collect_tuples(df) == EXISTING_ROWS
        data_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert data_file.is_relative_to(
            scratch.get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not data_file.exists()
