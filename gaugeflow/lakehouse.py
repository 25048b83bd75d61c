"""Lakehouse table definitions: the path, schema and partitioning of every stored table."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_date

from gaugeflow import schemas
from gaugeflow.config import Storage
from gaugeflow.functions.documents import columns_ddl
from gaugeflow.functions.times import DateRange
from gaugeflow.operators.entities import ENTITIES, READINGS, Entity
from gaugeflow.operators.star import StarSchema
from gaugeflow.session import configure_partition_sizing, is_local, prepare_session
from gaugeflow.sources import files
from gaugeflow.sources.catalog import Catalog
from gaugeflow.sources.evolving import EvolvingTable
from gaugeflow.sources.scratch import ScratchFolder
from gaugeflow.sources.tables import (
    MONTH_PARTITION_COLUMNS,
    AppendOnlyTable,
    Table,
    monthly_partition_options,
)

# Layouts for the large tables. Sorted files compress better and let a filter on the leading
# column skip most of their pages. Readings are queried by date, and features by station.
READINGS_LAYOUT = monthly_partition_options(
    "reading_datetime", sort_by=("reading_datetime", "station_id")
)
LEVELS_LAYOUT = monthly_partition_options(
    "reading_datetime", sort_by=("reading_datetime", "station_key")
)
BY_STATION_LAYOUT = monthly_partition_options(
    "reading_datetime", sort_by=("station_id", "reading_datetime")
)

# Marker directory that identifies a lakehouse root. It also holds the metadata written by `note`.
MARKER = "_gaugeflow"

LOAD_PARTITION_COLUMNS = ("load_no",)

JSON_ARCHIVE_OPTIONS = {
    "compression": "gzip",
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


class Lakehouse:
    """The tables, checkpoints and models under one root directory.

    Jobs overwrite tables, so the root must be new, empty or an existing lakehouse. `rules` holds
    validation rule overrides, keyed by entity and field.
    """

    def __init__(
        self, spark: SparkSession, storage: Storage, rules: Mapping | None = None
    ):
        self.spark = prepare_session(spark)
        self.storage = storage
        self.root = storage.root.rstrip("/")
        entities, rules = {entity.name: entity for entity in ENTITIES}, rules or {}
        if unknown := sorted(rules.keys() - entities.keys()):
            raise ValueError(
                f"there are rules for unknown tables: {', '.join(unknown)}"
            )
        self._ruled = {name: entities[name].with_rules(rules[name]) for name in rules}
        self._claim_root()
        configure_partition_sizing(
            spark, files.total_bytes(spark, self.silver(READINGS).path)
        )
        self.catalog = Catalog(spark, storage.database, self.root)
        table, log = self._table, self._log
        slice_options = {"slice_hours": storage.slice_hours}

        def gold_table(name: str, ddl: str, **layout) -> Table:
            return table(f"gold/{name}", ddl, format=storage.gold_format, **layout)

        self.archive_readings = table(
            "bronze/archive_readings",
            schemas.ARCHIVE_READINGS,
            partition_by=LOAD_PARTITION_COLUMNS,
        )
        self.legacy_readings = table(
            "bronze/legacy_readings",
            schemas.BRONZE_LEGACY,
            **monthly_partition_options("reading_datetime"),
        )
        self.routed_messages = table(
            "bronze/routed_messages", schemas.ROUTED_MESSAGES, partition_by=("route",)
        )
        self.json_archive = table(
            "archive/bronze_json",
            schemas.JSON_ARCHIVE,
            partition_by=("kafka_topic", "date_str"),
            format="json",
            options=JSON_ARCHIVE_OPTIONS,
        )
        self.rejected_lines = table(
            "quarantine/archive_lines",
            schemas.REJECTED_LINES,
            partition_by=LOAD_PARTITION_COLUMNS,
        )

        self.catchment_regions = table(
            "silver/catchment_regions", schemas.CATCHMENT_REGIONS
        )
        station_layout = {**BY_STATION_LAYOUT, **slice_options}
        self.ml_features = table(
            "silver/ml_features", schemas.ML_FEATURES, **station_layout
        )
        self.month_ends = table(
            "silver/month_ends", schemas.MONTH_ENDS, **BY_STATION_LAYOUT
        )
        self.first_readings = table(
            "silver/first_readings", schemas.SILVER_READINGS, **station_layout
        )
        self.measure_series = table(
            "silver/measure_series", schemas.MEASURE_SERIES, **BY_STATION_LAYOUT
        )
        self.confirmations = table(
            "silver/confirmations", schemas.SILVER_READINGS, **READINGS_LAYOUT
        )

        self.dim_time = gold_table("dim_time", schemas.DIM_TIME)
        self.dim_stations = gold_table("dim_stations", schemas.DIM_STATIONS)
        self.fact_water_levels = gold_table(
            "fact_water_levels",
            schemas.FACT_WATER_LEVELS,
            **LEVELS_LAYOUT,
            **slice_options,
        )
        self.fact_daily_summary = gold_table(
            "fact_daily_summary",
            schemas.FACT_DAILY_SUMMARY,
            **monthly_partition_options("time_key"),
        )
        self.fact_flood_events = gold_table(
            "fact_flood_events",
            schemas.FACT_FLOOD_EVENTS,
            **monthly_partition_options("event_start"),
        )
        self.dashboard_summary = gold_table(
            "dashboard_summary", schemas.DASHBOARD_SUMMARY
        )
        self.star_tables = (
            self.dim_time,
            self.dim_stations,
            self.fact_water_levels,
            self.fact_daily_summary,
            self.fact_flood_events,
            self.dashboard_summary,
        )

        self.risk_assessments = gold_table("risk_assessments", schemas.RISK_ASSESSMENTS)
        self.risk_metrics = gold_table("risk_metrics", schemas.RISK_METRICS)
        self.station_summaries = gold_table(
            "station_summaries", schemas.STATION_SUMMARIES
        )
        self.flood_predictions = gold_table(
            "flood_predictions", schemas.FLOOD_PREDICTIONS
        )
        self.level_forecasts = gold_table("level_forecasts", schemas.LEVEL_FORECASTS)
        self.warning_forecasts = gold_table(
            "warning_forecasts", schemas.WARNING_FORECASTS
        )
        self.level_predictions = gold_table(
            "level_predictions", schemas.LEVEL_PREDICTIONS, **station_layout
        )
        self.output_tables = (
            self.risk_assessments,
            self.risk_metrics,
            self.station_summaries,
            self.flood_predictions,
            self.level_forecasts,
            self.warning_forecasts,
            self.level_predictions,
        )

        self.fetch_log = log("operations/fetch_log", schemas.FETCH_LOG)
        self.outbox = table("operations/outbox", schemas.OUTBOX)
        self.publish_log = log("operations/publish_log", schemas.PUBLISH_LOG)
        self.last_successes = table("operations/last_successes", schemas.LAST_SUCCESSES)
        self.layer_runs = log("operations/layer_runs", schemas.LAYER_RUNS)
        self.quality_log = log("operations/quality_log", schemas.QUALITY_LOG)
        self.job_runs = log("operations/job_runs", schemas.JOB_RUNS)
        self.ingest_progress = log(
            "operations/ingest_progress", schemas.INGEST_PROGRESS
        )
        window_layout = monthly_partition_options("window_start")
        self.ingest_rate = table(
            "operations/ingest_rate", schemas.INGEST_RATE, **window_layout
        )
        self.call_health = table(
            "operations/call_health", schemas.CALL_HEALTH, **window_layout
        )
        self.feed_silences = table("operations/feed_silences", schemas.FEED_SILENCES)
        self.active_spells = table("operations/active_spells", schemas.ACTIVE_INTERVALS)
        self.incidents = table(
            "operations/incidents", schemas.INCIDENTS, partition_by=("alert_kind",)
        )
        self.level_alerts = table(
            "operations/level_alerts", schemas.LEVEL_ALERTS, partition_by=("batch_no",)
        )
        self.latest_readings = table(
            "operations/latest_readings", schemas.LATEST_READINGS
        )
        self.operations_tables = (
            self.fetch_log,
            self.publish_log,
            self.last_successes,
            self.layer_runs,
            self.incidents,
            self.quality_log,
            self.job_runs,
            self.ingest_progress,
            self.ingest_rate,
            self.call_health,
            self.feed_silences,
            self.level_alerts,
            self.latest_readings,
        )

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        gold_format: str = "parquet",
        rules: Mapping | None = None,
    ) -> "Lakehouse":
        """Create an empty lakehouse in shared scratch storage, kept until the application exits."""
        scratch_dir = ScratchFolder(spark).until_exit()
        return cls(
            spark, Storage(scratch_dir.path, scratch_dir.name, gold_format), rules
        )

    def ruled(self, entity: Entity) -> Entity:
        """Return the entity with this lakehouse's validation rule overrides applied."""
        return self._ruled.get(entity.name, entity)

    def note(self, key: str, value: str) -> None:
        """Persist a short, monotonically increasing value, such as a job's high-water mark."""
        files.make_dirs(self.spark, f"{self.root}/{MARKER}/{key}/{value}")

    def noted(self, key: str) -> str | None:
        """Return the greatest value recorded for a metadata key, or None if there is none."""
        paths = files.list_dir(self.spark, f"{self.root}/{MARKER}/{key}")
        return paths[-1].rpartition("/")[2] if paths else None

    def expired_before(self, layer: str) -> date | None:
        """Return the retention cutoff before which a layer's rows have been deleted, if any."""
        cutoff = self.noted(f"{layer}_expired")
        return cutoff and date.fromisoformat(cutoff)

    def bronze(self, topic: str) -> Table:
        """Return the table of raw messages for a topic."""
        return self._table(
            f"bronze/{topic}",
            schemas.BRONZE,
            partition_by=(*MONTH_PARTITION_COLUMNS, "day"),
        )

    def read_bronze(
        self, topics: Sequence[str] = schemas.TOPICS, dates: DateRange | None = None
    ) -> DataFrame:
        """Read and union the topics' raw messages, optionally filtered by broker date."""
        # Only a read from a table's root honours the stream's list of committed files.
        df = reduce(DataFrame.union, (self.bronze(topic).read() for topic in topics))
        return (
            df.filter(make_date(*MONTH_PARTITION_COLUMNS, "day").between(*dates))
            if dates
            else df
        )

    def parsed_bronze(self, topic: str) -> Table:
        """Return a topic's message table with typed responses, partitioned by ingestion date."""
        data_ddl = f"data struct<{columns_ddl(schemas.build_response_schema(topic))}>"
        ddl = f"{schemas.MESSAGE_LINEAGE}, {data_ddl}, ingestion_time timestamp, date_str string"
        return self._table(f"bronze_parsed/{topic}", ddl, partition_by=("date_str",))

    def items(self, entity: Entity) -> Table:
        """Return the staging table of unpacked, unvalidated records from the last silver run."""
        return self._table(f"items/{entity.name}", entity.item_ddl)

    def silver(self, entity: Entity) -> Table:
        """Return the table of an entity's current, valid rows."""
        layout = {**READINGS_LAYOUT, "slice_hours": self.storage.slice_hours}
        layout = layout if entity.name == READINGS.name else {}
        return self._table(f"silver/{entity.name}", entity.silver_ddl, **layout)

    def change_log(self, entity: Entity) -> AppendOnlyTable:
        """Return the change log: the silver row and change type for each key in a merge's input."""
        ddl = f"{entity.silver_ddl}, change_kind string, was_stored boolean"
        return self._log(f"changes/{entity.name}", ddl)

    def quarantine(self, entity: Entity) -> Table:
        """Return the table of an entity's invalid records, partitioned by Kafka timestamp month."""
        ddl = f"{entity.item_ddl}, violations string, {schemas.MONTH}"
        return self._table(
            f"quarantine/{entity.name}",
            ddl,
            **monthly_partition_options("kafka_timestamp"),
        )

    def custom_quarantine(self, name: str) -> EvolvingTable:
        """Return a quarantine table with schema evolution, for any other table's invalid rows."""
        return EvolvingTable(self.spark, f"{self.root}/quarantine/custom/{name}")

    def star(self, dates: DateRange | None = None) -> StarSchema:
        """Return the stored star schema, optionally filtering the facts to a date range."""
        return StarSchema(
            **{
                table.name: partial(table.read_dates, dates)
                for table in self.star_tables
            }
        )

    def checkpoint_path(self, stream: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.root}/checkpoints/{stream}"

    def model_path(self, model: str) -> str:
        """Return the path where a trained model is saved."""
        return f"{self.root}/models/{model}"

    def _claim_root(self) -> None:
        is_relative = ":" not in self.root and not self.root.startswith("/")
        if is_relative and not is_local(self.spark):
            raise ValueError(
                f"on a cluster the root must be a full path, not {self.root!r}"
            )
        marker_path = f"{self.root}/{MARKER}"
        if files.list_dir(self.spark, self.root) and not files.exists(
            self.spark, marker_path
        ):
            raise FileExistsError(
                f"{self.root} holds other files and is not a lakehouse"
            )
        slice_hours = str(self.storage.slice_hours)
        if (stored_hours := self.noted("slice_hours")) not in (None, slice_hours):
            raise ValueError(
                f"{self.root} was created with slice_hours = {stored_hours}"
            )
        self.note("slice_hours", slice_hours)

    def _table(self, path: str, ddl: str, **table_options) -> Table:
        return Table(self.spark, f"{self.root}/{path}", ddl, **table_options)

    def _log(self, path: str, ddl: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.root}/{path}", ddl)
