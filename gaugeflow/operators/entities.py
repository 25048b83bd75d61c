"""Entity definitions and bronze-to-silver transformations for the API's four record types.

Every entity goes through the same steps: its raw items are typed, validated against declared rules
and deduplicated to the latest valid version of each key. Invalid items are filtered out first, so
they never overwrite a valid one.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    current_timestamp,
    inline,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from gaugeflow import schemas
from gaugeflow.functions.numbers import int_or_default, is_finite
from gaugeflow.functions.text import normal_name, uri_id
from gaugeflow.functions.times import month_columns, parse_instant
from gaugeflow.operators import payloads, rules
from gaugeflow.operators.rules import FieldRule
from gaugeflow.operators.series import latest_per_key


@dataclass(frozen=True)
class Entity:
    """The schemas, validation rules and deduplication key of a record type.

    `clean` adds the silver columns to raw items. `version` orders the records of one key, and
    `attributes` are the columns compared to detect an update.
    """

    name: str
    topics: tuple[str, ...]
    item_ddl: str
    silver_ddl: str
    clean: Callable[[DataFrame], DataFrame]
    fields: tuple[FieldRule, ...]
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    version: tuple[str, ...] = schemas.DELIVERY_ORDER

    def with_rules(self, overrides: Mapping[str, Mapping]) -> "Entity":
        """Return a copy of the entity with per-field rule overrides applied."""
        schema = StructType.fromDDL(self.silver_ddl)
        column_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        return replace(
            self,
            fields=rules.apply_rule_overrides(self.fields, overrides, column_types),
        )

    def bounds(self, field_name: str) -> tuple[float, float]:
        """Return the valid range of a field."""
        return next(field.bounds for field in self.fields if field.name == field_name)

    def items(self, bronze: DataFrame) -> DataFrame:
        """Filter bronze rows to the entity's topics and parse their raw items."""
        item_schema = schemas.ITEM_SCHEMA_BY_TOPIC[self.topics[0]]
        return payloads.parse_items(
            payloads.filter_by_topics(bronze, self.topics), item_schema
        )

    def valid(self, items: DataFrame) -> DataFrame:
        """Return all valid records with the silver columns, including duplicates."""
        columns = StructType.fromDDL(self.silver_ddl).names
        return rules.filter_valid_rows(self.clean(items), self.fields).selectExpr(
            *columns
        )

    def invalid(self, items: DataFrame) -> DataFrame:
        """Return invalid records in their raw form, with the failed rules in `violations`."""
        cleaned = self.clean(items.withColumn("raw", struct(*items.columns)))
        return rules.filter_invalid_rows(cleaned, self.fields).select(
            "raw.*", "violations"
        )

    def current(self, items: DataFrame) -> DataFrame:
        """Build the silver table from the latest valid version of each key."""
        return latest_per_key(self.valid(items), self.key, self.version)


def deduplicate_deliveries(items: DataFrame) -> DataFrame:
    """Remove the duplicate items caused by at-least-once ingestion."""
    return latest_per_key(items, schemas.DELIVERY_ORDER, ["item_pos"])


def _clean_readings(items: DataFrame) -> DataFrame:
    parsed = struct(
        uri_id("station_uri").alias("station_id"),
        parse_instant(col("date_time")).alias("reading_datetime"),
    )
    # Unlike a plain projection, inline blocks predicate pushdown, which would repeat the parsing.
    typed = items.select(
        "*", inline(array(parsed)), col("level_value").alias("water_level")
    )
    return typed.withColumns(month_columns("reading_datetime"))


def _clean_stations(items: DataFrame) -> DataFrame:
    scale = col("stage_scale")
    low = scale["typical_low"]
    high = scale["typical_high"]
    record_high = scale["max_on_record"]
    has_scale = (
        is_finite(low) & is_finite(high) & is_finite(record_high) & (record_high > low)
    )
    return items.withColumns(
        {
            "station_id": uri_id("station_uri"),
            "latitude": col("lat"),
            "longitude": col("lon"),
            "station_name": normal_name("station_label"),
            "river_name": normal_name("river_name"),
            "town": normal_name("town"),
            "easting": int_or_default(col("easting")),
            "northing": int_or_default(col("northing")),
            "station_types": transform("type_uris", lambda uri: uri_id(uri)),
            "typical_low": when(has_scale, low),
            "typical_high": when(has_scale, high),
            "max_on_record_value": when(has_scale, record_high),
            "period_seconds": array_min("measure_list.period_seconds"),
            "processed_at": current_timestamp(),
        }
    )


def _clean_warnings(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {
            "flood_id": uri_id("warning_uri"),
            "area_id": uri_id("flood_area.area_uri"),
            "county": col("flood_area.county"),
            "area_description": col("flood_area.description"),
            "time_raised": parse_instant(col("time_raised")),
            "time_message_changed": parse_instant(col("time_message_changed")),
        }
    )


def _clean_areas(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {
            "area_id": uri_id("area_uri"),
            "river_name": normal_name("river_name"),
            "latitude": col("lat"),
            "longitude": col("lon"),
        }
    )


READINGS = Entity(
    name="readings",
    topics=(schemas.LIVE_READINGS_TOPIC, schemas.HISTORICAL_READINGS_TOPIC),
    item_ddl=schemas.READING_ITEMS,
    silver_ddl=schemas.SILVER_READINGS,
    clean=_clean_readings,
    fields=(
        FieldRule("station_id", "string", nullable=False, subject="station"),
        FieldRule(
            "reading_datetime",
            "timestamp",
            nullable=False,
            subject="time",
            if_null="invalid",
        ),
        FieldRule(
            "water_level", "double", False, bounds=schemas.LEVEL_BOUNDS, subject="level"
        ),
    ),
    # Records arrive nearly in time order, so sorting by time first is much cheaper.
    key=("reading_datetime", "station_id"),
    attributes=("water_level",),
)

STATIONS = Entity(
    name="stations",
    topics=(schemas.STATIONS_TOPIC,),
    item_ddl=schemas.STATION_ITEMS,
    silver_ddl=schemas.SILVER_STATIONS,
    clean=_clean_stations,
    fields=(
        FieldRule("station_id", "string", nullable=False, subject="station"),
        FieldRule("latitude", "double", nullable=False, bounds=(-90.0, 90.0)),
        FieldRule("longitude", "double", nullable=False, bounds=(-180.0, 180.0)),
    ),
    key=("station_id",),
    attributes=(
        "latitude",
        "longitude",
        "station_name",
        "river_name",
        "town",
        "easting",
        "northing",
    ),
)

WARNINGS = Entity(
    name="warnings",
    topics=(schemas.WARNINGS_TOPIC,),
    item_ddl=schemas.WARNING_ITEMS,
    silver_ddl=schemas.SILVER_WARNINGS,
    clean=_clean_warnings,
    fields=(
        FieldRule("flood_id", "string", nullable=False, subject="warning"),
        FieldRule("severity", "string", nullable=False, values=schemas.SEVERITIES),
        FieldRule("description", "string"),
    ),
    key=("flood_id",),
    attributes=(
        "severity",
        "severity_level",
        "description",
        "ea_area_name",
        "area_id",
        "county",
        "area_description",
        "is_tidal",
        "message_text",
        "time_raised",
        "time_message_changed",
    ),
    # Stale versions of a warning keep arriving after newer ones, so order by event time first.
    version=("time_message_changed", *schemas.DELIVERY_ORDER),
)

FLOOD_AREAS = Entity(
    name="flood_areas",
    topics=(schemas.AREAS_TOPIC,),
    item_ddl=schemas.AREA_ITEMS,
    silver_ddl=schemas.SILVER_AREAS,
    clean=_clean_areas,
    fields=(FieldRule("area_id", "string", nullable=False, subject="area"),),
    key=("area_id",),
    attributes=("county", "description", "river_name", "latitude", "longitude"),
)

ENTITIES = (STATIONS, READINGS, WARNINGS, FLOOD_AREAS)
