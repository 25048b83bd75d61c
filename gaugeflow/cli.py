"""Command-line interface with one subcommand per job, intended for cron or another scheduler."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from gaugeflow.config import Config, load_config
from gaugeflow.functions.times import DateRange
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import facts, monitoring, requests
from gaugeflow.operators.entities import ENTITIES, READINGS, STATIONS, WARNINGS
from gaugeflow.plans import (
    backup,
    extraction,
    gold,
    gold_refresh,
    ingest,
    layers,
    maintenance,
    quality,
    revalidation,
    runs,
    silver,
    training,
)
from gaugeflow.reports import REPORTS, ReportScope
from gaugeflow.session import build_session
from gaugeflow.sources import files
from gaugeflow.sources.brokers import Broker, open_broker
from gaugeflow.sources.database import DatabaseTable
from gaugeflow.streaming import bronze, metrics, readings
from gaugeflow.streaming.runner import await_all


@dataclass(frozen=True)
class Run:
    """Execution context passed to each command handler."""

    lake: Lakehouse
    config: Config
    args: Namespace

    @property
    def broker(self) -> Broker:
        """The configured message broker."""
        return open_broker(
            self.lake.spark, self.config.streaming.broker, self.config.kafka
        )

    @property
    def dates(self) -> DateRange | None:
        """The command's date filter, if any. The end date defaults to `--as-of`."""
        start_date = self.args.start_date
        end_date = self.args.end_date
        if end_date and not start_date:
            raise SystemExit("--end-date needs a --start-date")
        return (start_date, end_date or self.args.as_of.date()) if start_date else None

    def measure(self, layer: str, job: Callable[[Lakehouse], runs.Flow]) -> None:
        """Run a layer's job and log its duration and row counts."""
        with runs.layer_meter(self.lake) as measure:
            measure(layer, partial(job, self.lake))

    def show(self, df: DataFrame) -> None:
        """Write the full result to a new `--output` directory if set, or print the first rows."""
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(self.args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and record it in the job log unless it is read-only."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gaugeflow").setLevel(logging.INFO)
    config = _resolve_config(args)
    spark = build_session(config.spark)
    is_read_only = args.action in (_run_report, _run_sql, _run_lag)
    if is_read_only and not files.exists(spark, config.storage.root):
        raise SystemExit(f"there is no lakehouse at {config.storage.root}")
    lake = Lakehouse(spark, config.storage, config.rules)
    with nullcontext() if is_read_only else runs.recorded(lake, args.command):
        args.action(Run(lake, config, args))


def _run_extract(run: Run) -> None:
    """Poll the feeds that are due, or backfill history, and publish any unsent responses."""
    lake = run.lake
    service_config = run.config.service
    as_of = run.args.as_of
    if run.args.history:
        only_gaps = run.args.history == "gaps"
        polls = extraction.plan_history(
            lake, as_of.date(), service_config.history_days, only_gaps
        )
    else:
        feeds = [
            feed
            for feed in service_config.feeds
            if feed.topic in (run.args.feed or [feed.topic])
        ]
        if not feeds:
            raise SystemExit("no such feed is configured")
        due_polls = requests.due_polls(
            feeds, lake.silver(STATIONS).read(), as_of, as_of
        )
        polls = extraction.outstanding(lake, due_polls)
    outcomes_df = extraction.poll_service(lake, service_config, run.broker, polls)
    run.show(outcomes_df.groupBy("topic", "outcome").count())


def _run_resend(run: Run) -> None:
    """Retry publishing responses that the broker rejected, without calling the service."""
    attempts_df = extraction.publish_outbox(
        run.lake, run.broker, run.config.service.retries
    )
    run.show(extraction.publish_rates(attempts_df))


def _run_publish_warnings(run: Run) -> None:
    """Publish each bronze warning to another broker as a keyed message with its own envelope."""
    items_df = WARNINGS.items(run.lake.read_bronze(WARNINGS.topics, run.dates))
    ingest.publish_warnings(
        items_df, open_broker(run.lake.spark, run.args.target, run.config.kafka)
    )


def _run_bronze(run: Run) -> None:
    """Stream the topics into bronze."""
    if failures := bronze.BronzeIngest(
        run.lake, run.broker, run.config.streaming
    ).run():
        raise SystemExit(f"some topics were not landed: {failures}")


def _run_load_csv(run: Run) -> None:
    """Load new CSV archives from a directory into bronze."""
    ingest.load_csv_archives(run.lake, run.args.folder)


def _run_load_database(run: Run) -> None:
    """Load the readings table from a legacy database into bronze."""
    table = DatabaseTable(run.args.url, run.args.table, run.args.key, run.config.jdbc)
    ingest.load_database_history(run.lake, table, run.args.readers)


def _run_load_regions(run: Run) -> None:
    """Overwrite the catchment-to-region lookup table from a CSV file."""
    ingest.load_catchment_regions(run.lake, run.args.file)


def _silver(run: Run) -> None:
    """Refresh silver from bronze."""
    if run.args.full:
        run.measure("silver", silver.build_silver)
        run.show(silver.reconcile_row_counts(run.lake))
        return
    if run.args.archives:
        silver.merge_archives(run.lake)
    run.measure("silver", silver.update_silver)


def _run_revalidate(run: Run) -> None:
    """Apply updated validation rules to silver and its quarantine tables, then rebuild gold."""
    run.show(revalidation.revalidate_silver(run.lake))
    if run.lake.fact_water_levels.exists():
        run.measure("gold", gold.build_gold)
        gold.register_gold(run.lake)


def _run_measures(run: Run) -> None:
    """Rebuild the table that stores one time series per station and measure."""
    items_df = silver.unpack_all(run.lake, READINGS)
    silver.write_measure_series(run.lake, items_df, run.lake.silver(STATIONS).read())


def _run_features(run: Run) -> None:
    """Rebuild only the feature table. Use this when a stream maintains the silver readings."""
    silver.write_features(run.lake, run.lake.silver(READINGS).read())


def _run_gold(run: Run) -> None:
    """Refresh the star schema from silver and register it in the catalog."""
    if run.dates and run.args.full:
        raise SystemExit("--full rebuilds all dates, so it takes no --start-date")
    if run.dates:
        gold_refresh.rebuild_range(run.lake, *run.dates)
    elif run.args.full:
        run.measure("gold", gold.build_gold)
    else:
        run.measure("gold", gold_refresh.update_gold)
    gold.register_gold(run.lake)


def _run_summarise(run: Run) -> None:
    """Write the current risk, monthly risk, station summary and six-hour projection tables."""
    gold.write_output_tables(run.lake)


def _run_layers(run: Run) -> None:
    """Run bronze, silver and gold in order, with quality checks for each layer."""
    layers.run_pipeline(
        run.lake, run.broker, run.config.quality, run.args.as_of, run.args.full
    )


def _run_checks(run: Run) -> None:
    """Run a layer's data quality checks and log the results."""
    quality_config = run.config.quality
    run.show(
        quality.check_layer(
            run.lake, run.args.layer, quality_config, run.args.as_of, run.dates
        )
    )


def _run_stream(run: Run) -> None:
    """Run a streaming job by name."""
    lake = run.lake
    streaming_config = run.config.streaming
    alert_config = run.config.alerts
    args = run.args
    match args.name:
        case "call-health":
            queries = [
                metrics.start_call_health(
                    lake, lake.fetch_log, streaming_config, alert_config
                )
            ]
        case "feed-silences":
            queries = [
                metrics.start_feed_silences(
                    lake, run.broker, streaming_config, alert_config
                )
            ]
        case "incidents":
            queries = metrics.start_incidents(
                lake, run.broker, lake.fetch_log, streaming_config, alert_config
            )
        case "forecasts":
            since = args.since or datetime.fromtimestamp(0, UTC)
            queries = [
                readings.start_forecast_scoring(
                    lake, run.broker, streaming_config, since, args.model
                )
            ]
        case name:
            queries = [BROKER_STREAMS[name](lake, run.broker, streaming_config)]
    await_all(queries)


def _run_train(run: Run) -> None:
    """Train and save both models, and evaluate them on data at or after the cutoff."""
    run.show(training.train_models(run.lake, run.args.cutoff))


def _run_score(run: Run) -> None:
    """Score each station's latest reading with the saved models."""
    training.score_latest(run.lake)


def _run_compact(run: Run) -> None:
    """Compact small files in the silver and gold tables."""
    run.show(maintenance.compact_lakehouse(run.lake))


def _run_zorder(run: Run) -> None:
    """Write a copy of the water level fact table, Z-ordered by station and time."""
    maintenance.write_z_ordered(
        run.lake.fact_water_levels, run.args.folder, facts.LEVEL_KEY
    )


def _run_split(run: Run) -> None:
    """Write a copy of the silver readings, hash-partitioned by station."""
    readings_df = run.lake.silver(READINGS).read_dates(run.dates)
    maintenance.write_hash_partitioned(
        readings_df, run.args.folder, "station_id", run.args.groups
    )


def _run_expire(run: Run) -> None:
    """Delete silver and gold rows that are past their retention period."""
    maintenance.apply_retention(run.lake, run.args.as_of.date())


def _run_export(run: Run) -> None:
    """Archive bronze as gzipped JSON."""
    ingest.export_json(run.lake, run.lake.read_bronze(dates=run.dates))


def _run_restore(run: Run) -> None:
    """Restore the bronze JSON archive to a message directory usable as a file-based broker."""
    ingest.restore_json(run.lake, run.args.folder)


def _run_backup(run: Run) -> None:
    """Create a new backup of all or selected silver and gold tables under a directory."""
    tables_by_name = backup.get_critical_tables(run.lake)
    if unknown_tables := set(run.args.table) - tables_by_name.keys():
        raise SystemExit(
            f"unknown tables {sorted(unknown_tables)}; choose from {', '.join(tables_by_name)}"
        )
    backup_number = backup.create_backup(
        run.lake, run.args.folder, [tables_by_name[name] for name in run.args.table]
    )
    print(f"backup {backup_number} is complete")


def _run_restore_backup(run: Run) -> None:
    """Restore a backup (the latest by default) to a new lakehouse root."""
    backup.restore_backup(run.lake, run.args.folder, run.args.number)


def _run_report(run: Run) -> None:
    """Generate a report or the data for a chart."""
    args = run.args
    filters = (args.station, args.station_type, args.region, args.risk)
    run.show(REPORTS[args.name](ReportScope(run.lake, args.as_of, run.dates, *filters)))


def _run_lag(run: Run) -> None:
    """Report the bronze offset lag for each topic partition."""
    topics = run.config.streaming.topics
    run.show(
        monitoring.offset_lag(run.broker.read(topics), [run.lake.read_bronze(topics)])
    )


def _run_sql(run: Run) -> None:
    """Run a SQL query against the silver and gold tables, views, logs and metrics."""
    silver.register_silver(run.lake)
    gold.register_gold(run.lake)
    for table in (*run.lake.output_tables, *run.lake.operations_tables):
        run.lake.catalog.register_table(table)
    run.show(run.lake.catalog.query(run.args.query))


BROKER_STREAMS = {
    "parsed-warnings": bronze.start_parsed_ingest,
    "dead-letters": bronze.start_routing,
    "first-readings": readings.start_deduplication,
    "latest-readings": readings.start_latest_readings,
    "ingest-rate": metrics.start_ingest_rate,
    "level-alerts": readings.start_level_alerts,
    **{
        f"silver-{entity.name}": partial(readings.start_silver_merge, entity=entity)
        for entity in ENTITIES
    },
}
OTHER_STREAMS = ("call-health", "feed-silences", "incidents", "forecasts")


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument("--config", help="a TOML file of settings")
    common_parser.add_argument("--root", help="the folder of the lakehouse")
    common_parser.add_argument(
        "--broker", help="kafka://host:port or a folder of messages"
    )
    common_parser.add_argument(
        "--once", action="store_true", help="stop a stream when it has caught up"
    )
    common_parser.add_argument(
        "--as-of",
        type=_parse_utc_timestamp,
        default=datetime.now(UTC),
        help="default: now",
    )
    common_parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    common_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print otherwise"
    )

    date_parser = ArgumentParser(add_help=False)
    date_parser.add_argument(
        "--start-date", type=date.fromisoformat, help="only from this date on"
    )
    date_parser.add_argument(
        "--end-date", type=date.fromisoformat, help="only up to this date, included"
    )

    parser = ArgumentParser(prog="gaugeflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable[[Run], None], *extra_parents: ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=[common_parser, *extra_parents], help=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    full_refresh_kwargs = {
        "action": "store_true",
        "help": "rebuild everything rather than take what is new",
    }

    add_argument = add_command("extract", _run_extract)
    add_argument(
        "--history", choices=("all", "gaps"), help="fetch the stations' history instead"
    )
    add_argument(
        "--feed",
        action="append",
        help="poll only the feeds of this topic; may be repeated",
    )
    add_command("resend", _run_resend)
    add_command("publish-warnings", _run_publish_warnings, date_parser)(
        "target", help="the receiving broker"
    )
    add_command("bronze", _run_bronze)
    add_command("load-csv", _run_load_csv)("folder")
    add_command("load-regions", _run_load_regions)("file")
    add_argument = add_command("load-database", _run_load_database)
    add_argument("url", help="a JDBC URL")
    add_argument("table")
    add_argument("--key", default="reading_id", help="the table's integer key")
    add_argument("--readers", type=int, default=8)
    add_argument = add_command("silver", _silver)
    add_argument("--full", **full_refresh_kwargs)
    add_argument(
        "--archives", action="store_true", help="also merge the CSV and database loads"
    )
    add_command("revalidate", _run_revalidate)
    add_command("measures", _run_measures)
    add_command("features", _run_features)
    add_command("gold", _run_gold, date_parser)("--full", **full_refresh_kwargs)
    add_command("summarise", _run_summarise)
    add_command("layers", _run_layers)("--full", **full_refresh_kwargs)
    add_command("check", _run_checks, date_parser)("layer", choices=quality.LAYERS)
    add_argument = add_command("stream", _run_stream)
    add_argument("name", choices=[*BROKER_STREAMS, *OTHER_STREAMS])
    add_argument(
        "--since",
        type=_parse_utc_timestamp,
        help="for forecasts: the earliest reading to predict from",
    )
    add_argument(
        "--model",
        help="for forecasts: the folder of a saved model other than the lakehouse's",
    )
    add_command("train", _run_train)(
        "--cutoff", type=_parse_utc_timestamp, required=True
    )
    add_command("score", _run_score)
    add_command("compact", _run_compact)
    add_command("zorder", _run_zorder)("folder", help="a new folder for the copy")
    add_argument = add_command("split", _run_split, date_parser)
    add_argument("folder", help="a new folder for the copy")
    add_argument("--groups", type=int, default=10)
    add_command("expire", _run_expire)
    add_command("export", _run_export, date_parser)
    add_command("restore", _run_restore)("folder", help="a new folder for the messages")
    add_argument = add_command("backup", _run_backup)
    add_argument("folder", help="where the backups are kept")
    add_argument(
        "--table",
        action="append",
        default=[],
        help="such as silver/readings; may be repeated",
    )
    add_argument = add_command("restore-backup", _run_restore_backup)
    add_argument("folder", help="where the backups are kept")
    add_argument("--number", type=int)
    add_argument = add_command("report", _run_report, date_parser)
    add_argument("name", choices=REPORTS)
    add_argument("--station", help="the id of one station, for readings")
    add_argument("--station-type", help="for stations and filtered_trends")
    add_argument(
        "--region", action="append", help="for filtered_trends; may be repeated"
    )
    add_argument(
        "--risk",
        action="append",
        help="a risk category, for filtered_trends; may be repeated",
    )
    add_command("lag", _run_lag)
    add_command("sql", _run_sql)("query")
    return parser


def _resolve_config(args: Namespace) -> Config:
    """Load the config file, or the defaults, and apply command-line overrides."""
    config = load_config(args.config) if args.config else Config()
    streaming_config = replace(
        config.streaming,
        broker=args.broker or config.streaming.broker,
        until_caught_up=args.once or config.streaming.until_caught_up,
    )
    storage_config = replace(config.storage, root=args.root or config.storage.root)
    return replace(config, storage=storage_config, streaming=streaming_config)


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
