"""End-to-end CLI tests against a small lakehouse."""

import math
from itertools import count
from pathlib import Path

import pytest

from gaugeflow import cli, schemas
from gaugeflow.config import Config, load_config
from gaugeflow.operators.entities import ENTITIES, STATIONS
from gaugeflow.queries import dashboards
from gaugeflow.reports import REPORTS, ReportScope
from gaugeflow.sources.brokers import FolderBroker
from tests.build import (
    at,
    make_df,
    make_message,
    make_messages_df,
    make_reading_message,
    make_station_message,
    format_timestamp,
    collect_tuples,
)
from tests.compare import list_data_files

WARNING = {
    "@id": "id/W",
    "severity": "Flood Alert",
    "floodArea": {"@id": "id/meadow"},
    "timeRaised": format_timestamp(at()),
    "timeMessageChanged": format_timestamp(at(hours=30)),
}


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def run(spark, home):
    """Build a lakehouse and provide a function that runs a CLI command and returns its output, if any."""
    readings = [
        (name, at(hours=h), 1 + math.sin(h / 9)) for name in "AB" for h in range(96)
    ]
    messages_df = make_messages_df(
        spark,
        make_station_message("A", riverName="Wend", catchmentName="Vale"),
        make_station_message("B", high=1.9, measures=[{"periodSeconds": 3600}]),
        make_reading_message(*readings),
        make_message("flood-warnings", [WARNING]),
        make_message("flood-areas", [{"@id": "id/meadow", "riverName": "wend"}]),
    )
    FolderBroker(spark, str(home / "topics")).deliver(messages_df)
    (home / "regions.csv").write_text("catchment_name,region_name\nVale,North\n")
    (home / "settings.toml").write_text(f"""
        storage = {{ root = "{home}/lake", database = "cli_test", gold_format = "orc" }}
        streaming.broker = "{home}/topics"
        spark."spark.sql.session.timeZone" = "{spark.conf.get("spark.sql.session.timeZone")}"
        """)
    output_ids = count()

    def run_command(*args):
        output = home / f"output-{next(output_ids)}"
        cli.main(
            [*args, "--config", str(home / "settings.toml"), "--output", str(output)]
        )
        return spark.read.parquet(str(output)) if output.exists() else None

    run_command("load-regions", str(home / "regions.csv"))
    run_command("bronze", "--once")
    run_command("silver")
    run_command("gold")
    return run_command


def test_gold_uses_configured_format_and_supports_sql(run, home):
    regions = run("sql", "SELECT region, station_count FROM v_regional_analysis")
    assert collect_tuples(regions) == [("North", 1), ("UNKNOWN", 1)]
    assert {path.suffix for path in list_data_files(home / "lake/gold")} == {".orc"}
    table_names = {row.tableName for row in run("sql", "SHOW TABLES").collect()}
    assert {"readings", "ml_features", "dim_time", "v_daily_trends"} < table_names
    assert ("gold", None) in collect_tuples(
        run("sql", "SELECT job, error FROM job_runs")
    )


def test_stations_report_is_not_truncated(spark, lake):
    stations = [{"station_id": str(i)} for i in range(600)]
    lake.silver(STATIONS).overwrite(make_df(spark, schemas.SILVER_STATIONS, stations))
    assert REPORTS["stations"](ReportScope(lake, at())).count() == 600


def test_reports_apply_date_range_and_filters(run):
    date_args = ("--start-date", "2025-01-02", "--end-date", "2025-01-02")
    assert collect_tuples(
        run("report", "top_stations", *date_args), "total_readings"
    ) == [(24,), (24,)]
    assert (
        collect_tuples(
            run("report", "readings", *date_args, "--station", "B"), "station_id"
        )
        == [("B",)] * 24
    )
    north_df = run("report", "filtered_trends", "--region", "North", "--risk", "HIGH")
    assert collect_tuples(north_df, "station_key") == [("A",)] * 4
    with pytest.raises(SystemExit, match="needs a --start-date"):
        run("report", "readings", *date_args[2:])


def test_copy_commands_write_all_rows(spark, run, home):
    cases = [
        ("publish-warnings", "parquet", 1),
        ("zorder", "orc", 192),
        ("split", "parquet", 192),
    ]
    for command, file_format, expected_count in cases:
        run(command, str(home / command))
        assert (
            spark.read.load(str(home / command), file_format).count() == expected_count
        )


def test_export_and_restore_preserve_ingested_messages(spark, run, home):
    run("export", "--start-date", "2025-01-01")
    run("restore", str(home / "restored"))
    original, restored = (
        FolderBroker(spark, str(home / name)) for name in ("topics", "restored")
    )
    assert collect_tuples(restored.read()) == collect_tuples(original.read())


@pytest.mark.usefixtures("run")
def test_missing_directory_is_not_treated_as_empty(spark, home):
    with pytest.raises(SystemExit, match="no lakehouse"):
        cli.main(
            [
                "lag",
                "--config",
                str(home / "settings.toml"),
                "--root",
                str(home / "typo"),
            ]
        )
    with pytest.raises(FileNotFoundError, match="typo"):
        dashboards.total_stations(spark, str(home / "typo"))


def test_rebuild_and_maintenance_commands_preserve_ranking(run):
    ranking = collect_tuples(
        run("report", "top_stations"), "station_name", "high_risk_events"
    )
    assert [name for name, _ in ranking] == ["A", "B"]
    commands = (
        ("layers",),
        ("layers", "--full"),
        ("gold", "--start-date", "2025-01-02", "--end-date", "2025-01-03"),
        ("features",),
        ("revalidate",),
        ("compact",),
        ("expire", "--as-of", "2027-01-01"),
    )
    for command in commands:
        run(*command)
        assert (
            collect_tuples(
                run("report", "top_stations"), "station_name", "high_risk_events"
            )
            == ranking
        )
    assert collect_tuples(run("lag"), "consumer_lag") == [(0,)] * 4


def test_saved_models_score_latest_reading_per_station(run):
    assert run("train", "--cutoff", "2025-01-04").count() == 6
    run("score")
    run("summarise")
    latest_readings = [("A", at(hours=95)), ("B", at(hours=95))]
    for table in ("level_forecasts", "warning_forecasts", "risk_assessments"):
        df = run("sql", f"SELECT * FROM {table}")
        assert collect_tuples(df, df.columns[0], "reading_datetime") == latest_readings


@pytest.mark.parametrize("name", [*cli.BROKER_STREAMS, "feed-silences", "call-health"])
def test_each_stream_runs_once_and_writes_checkpoint(run, home, name):
    existing_checkpoints = set((home / "lake/checkpoints").iterdir())
    run("stream", name, "--once")
    assert len(set((home / "lake/checkpoints").iterdir()) - existing_checkpoints) == 1


def test_composite_streams_populate_their_tables(run):
    run("train", "--cutoff", "2025-01-04")
    run("stream", "forecasts", "--once", "--since", "2025-01-04")
    run("stream", "incidents", "--once")
    assert run("sql", "SELECT * FROM level_predictions").count() == 48
    first_day_df = run(
        "sql", "SELECT * FROM incidents WHERE ended_at < '2025-01-02 00:00:00Z'"
    )
    assert (
        collect_tuples(first_day_df, "alert_kind", "duration_minutes")
        == [("DATA_LAG", 480)] * 4
    )


def test_restores_backup_to_different_root(spark, run, home):
    run("backup", str(home / "vault"), "--table", "gold/fact_water_levels")
    run("restore-backup", str(home / "vault"), "--root", str(home / "second"))
    assert spark.read.orc(str(home / "second/gold/fact_water_levels")).count() == 192


def test_measures_are_stored_and_no_resends_are_pending(run):
    run("measures")
    assert collect_tuples(
        run("sql", "SELECT DISTINCT measure_id FROM measure_series")
    ) == [("UNKNOWN",)]
    assert run("resend").isEmpty()


def test_failed_job_is_logged_with_error(run):
    with pytest.raises(ValueError):
        run("extract")
    history = run("report", "job_history").filter("job = 'extract'").first()
    assert (history.failures, history.last_error) == (
        1,
        "ValueError: the service has no base_url",
    )


def test_example_config_matches_defaults():
    example = load_config(Path(__file__).parents[1] / "gaugeflow.example.toml")
    assert (example.quality, example.alerts) == (Config().quality, Config().alerts)
    assert example.service.feeds == Config().service.feeds
    for entity in ENTITIES:
        assert entity.with_rules(example.rules.get(entity.name, {})) == entity


def test_rejects_unknown_config_key(tmp_path):
    (tmp_path / "settings.toml").write_text("quality.silver.max_nul_percentage = 1")
    with pytest.raises(ValueError, match="max_nul_percentage"):
        load_config(tmp_path / "settings.toml")
