"""Access to a folder of landed feeds and the silver and gold tables derived from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeflow import schemas
from gaugeflow.functions.times import DateRange, may_be_in_date_range, in_date_range
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import dimensions, facts, payloads
from gaugeflow.operators.entities import (
    FLOOD_AREAS,
    READINGS,
    STATIONS,
    WARNINGS,
    Entity,
)
from gaugeflow.operators.star import StarSchema
from gaugeflow.plans import gold
from gaugeflow.session import configure_partition_sizing, run_concurrently
from gaugeflow.sources import files
from gaugeflow.sources.brokers import FolderBroker
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import Table

# Default as-of dates for reports: the end dates of the item tables and the messages.
ITEMS_END_DATE = date(2025, 12, 29)
MESSAGES_END_DATE = date(2026, 1, 5)

# Inclusive date range of the recorded API calls.
CALL_DATES = (date(2026, 1, 3), date(2026, 1, 4))

ITEM_TABLES = {
    READINGS: "reading_items",
    STATIONS: "station_items",
    WARNINGS: "warning_items",
    FLOOD_AREAS: "area_items",
}

TABLES = {
    **{name: entity.item_ddl for entity, name in ITEM_TABLES.items()},
    "topic_messages": schemas.MESSAGES,
    "catchment_regions": schemas.CATCHMENT_REGIONS,
    "api_calls": schemas.API_CALLS,
    "archive_lines": schemas.ARCHIVE_LINES,
    "legacy_readings": schemas.LEGACY_READINGS,
    "check_log": schemas.CHECK_LOG,
}


class Feeds:
    """Reader for the `TABLES` in a folder, each a Parquet file or directory named `<name>.parquet`.

    If `dates` is set, silver and gold include only the readings in that date range.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dates: DateRange | None = None
    ):
        self.spark = configure_partition_sizing(spark)
        self.folder = str(folder).rstrip("/")
        self.dates = dates
        self._silver: dict[str, DataFrame] = {}

    def table(self, name: str) -> Table:
        """Return the named table. Raises if it is missing, so a mistyped path is not read as empty."""
        table = Table(self.spark, f"{self.folder}/{name}.parquet", TABLES[name])
        if not table.exists():
            raise FileNotFoundError(table.path)
        configure_partition_sizing(
            self.spark, files.total_bytes(self.spark, table.path)
        )
        return table

    def read(self, name: str) -> DataFrame:
        """Read the named table as a DataFrame."""
        return self.table(name).read()

    def broker(self) -> FolderBroker:
        """Return a broker that serves the messages not yet ingested."""
        return FolderBroker(self.spark, self.table("topic_messages").path)

    def bronze(self) -> DataFrame:
        """Return the messages from all topics as bronze rows."""
        return payloads.to_bronze(self.read("topic_messages"))

    def items(self, entity: Entity) -> DataFrame:
        """Read an entity's landed items."""
        return self.read(ITEM_TABLES[entity])

    def valid(self, entity: Entity) -> DataFrame:
        """Return an entity's valid items. Avoids the shuffle in `silver` when duplicates are acceptable."""
        return entity.valid(self.items(entity))

    def silver(self, entity: Entity) -> DataFrame:
        """Return an entity's silver DataFrame."""
        if entity.name not in self._silver:
            self._silver[entity.name] = self._current(entity)
        return self._silver[entity.name]

    def scales(self) -> DataFrame:
        """Return the station scales needed by the fact tables, skipping the region lookup."""
        return dimensions.select_station_scales(self.silver(STATIONS))

    def star(self) -> StarSchema:
        """Return the star schema as lazily built DataFrames."""

        def build_dim_time() -> DataFrame:
            if self.dates is None:
                return dimensions.build_date_dimension_from_readings(
                    self.valid(READINGS)
                )
            return dimensions.build_date_dimension(self.spark, *self.dates)

        def build_dim_stations() -> DataFrame:
            regions = self.read("catchment_regions")
            return dimensions.build_station_dimension(self.silver(STATIONS), regions)

        star = StarSchema(
            dim_time=build_dim_time,
            dim_stations=build_dim_stations,
            fact_water_levels=lambda: facts.build_water_level_fact(
                self.silver(READINGS), self.scales()
            ),
            fact_daily_summary=lambda: facts.build_daily_summary(
                star["fact_water_levels"]
            ),
            fact_flood_events=lambda: facts.detect_flood_events(
                star["fact_water_levels"], self.scales()
            ),
        )
        return star

    def store_silver(self, lake: Lakehouse) -> None:
        """Write the gold job's input tables to a lakehouse."""
        run_concurrently(
            self.spark,
            lambda: lake.silver(READINGS).overwrite(self.silver(READINGS)),
            lambda: lake.silver(STATIONS).overwrite(self.silver(STATIONS)),
            lambda: lake.catchment_regions.overwrite(self.read("catchment_regions")),
        )

    def gold_lakehouse(self) -> Lakehouse:
        """Create a scratch lakehouse populated with the star schema."""
        lake = Lakehouse.scratch(self.spark)
        readings = materialize(self.silver(READINGS).select(*schemas.READING_COLUMNS))
        gold.write_star_schema(lake, readings, self.star()["dim_stations"])
        return lake

    def _current(self, entity: Entity) -> DataFrame:
        items = self.items(entity)
        if entity is not READINGS or self.dates is None:
            return entity.current(items)
        candidates = items.filter(may_be_in_date_range(col("date_time"), *self.dates))
        return entity.current(candidates).filter(
            in_date_range(col("reading_datetime"), *self.dates)
        )
