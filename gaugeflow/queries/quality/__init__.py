"""Data quality queries: per-layer checks and row-level validation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.config import Quality
from gaugeflow.functions.times import start_of_day
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import checks, faults, validation
from gaugeflow.operators.entities import (
    ENTITIES,
    FLOOD_AREAS,
    READINGS,
    STATIONS,
    WARNINGS,
)
from gaugeflow.plans import quality, silver
from gaugeflow.queries.feeds import MESSAGES_END_DATE, Feeds

REPORT_COLUMNS = (
    "layer",
    "table_name",
    "check_name",
    "record_count",
    "error_count",
    "status",
)


def bronze_quality_report(
    spark: SparkSession,
    folder: str,
    config: Quality = Quality(),
    as_of: datetime = start_of_day(MESSAGES_END_DATE),
) -> DataFrame:
    """Run and log the bronze checks on every broker topic."""
    report = checks.bronze_checks(
        Feeds(spark, folder).read("topic_messages"), as_of, config.bronze
    )
    check_results = quality.record(
        Lakehouse.scratch(spark), "bronze", report, config.fail_on_error
    )
    return check_results.select(*REPORT_COLUMNS)


def silver_quality_report(
    spark: SparkSession, folder: str, config: Quality = Quality()
) -> DataFrame:
    """Run and log the silver checks on the readings before and after cleaning."""
    feeds = Feeds(spark, folder)
    typed_df = READINGS.clean(feeds.items(READINGS))
    cleaned_df = feeds.silver(READINGS)
    stations = feeds.silver(STATIONS)
    report = checks.cleaning_checks(typed_df, cleaned_df, stations, config.silver)
    check_results = quality.record(
        Lakehouse.scratch(spark), "silver", report, config.fail_on_error
    )
    return check_results.select(*REPORT_COLUMNS)


def gold_quality_report(
    spark: SparkSession, folder: str, config: Quality = Quality()
) -> DataFrame:
    """Build gold, then run and log the gold checks on the stored tables."""
    check_results = quality.check_layer(
        Feeds(spark, folder).gold_lakehouse(), "gold", config
    )
    return check_results.select("layer", "check_name", "observed", "status")


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Report null rates, duplicate keys and out-of-range levels without treating them as errors."""
    return silver.validate_readings(
        READINGS.clean(Feeds(spark, folder).items(READINGS))
    )


def validate_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each raw warning in the messages."""
    return validation.warning_verdicts(Feeds(spark, folder).bronze())


def duplicate_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find stations with duplicate records and report whether the duplicates conflict."""
    return validation.duplicate_stations(Feeds(spark, folder).items(STATIONS))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each validation rule per table and day."""
    feeds = Feeds(spark, folder)
    invalid_by_table = {
        entity.name: entity.invalid(feeds.items(entity)) for entity in ENTITIES
    }
    return validation.count_violations(invalid_by_table)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find unknown stations and flood areas referenced by readings and warnings."""
    tables = map(
        Feeds(spark, folder).silver, (READINGS, STATIONS, WARNINGS, FLOOD_AREAS)
    )
    return validation.orphan_references(*tables)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect new or missing item fields per topic and day."""
    return validation.schema_drift(Feeds(spark, folder).bronze())


def level_anomalies(
    spark: SparkSession, folder: str, max_z_score: float = 3.0
) -> DataFrame:
    """Find each station's outlier readings by z-score."""
    return faults.level_anomalies(Feeds(spark, folder).silver(READINGS), max_z_score)


def level_spikes(spark: SparkSession, folder: str, min_delta: float = 0.5) -> DataFrame:
    """Find isolated readings that differ sharply from both the previous and the next reading."""
    return faults.level_spikes(Feeds(spark, folder).silver(READINGS), min_delta)


def stuck_sensors(
    spark: SparkSession, folder: str, min_readings: int = 12
) -> DataFrame:
    """Find runs of consecutive readings in which a station reported an identical level."""
    return faults.stuck_sensors(Feeds(spark, folder).silver(READINGS), min_readings)
