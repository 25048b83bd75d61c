"""Table maintenance queries: upserts, incremental refreshes and file layout optimization."""

from collections.abc import Callable
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, lit

from gaugeflow.config import load_config
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import archives, facts
from gaugeflow.operators.entities import (
    FLOOD_AREAS,
    READINGS,
    STATIONS,
    WARNINGS,
    Entity,
)
from gaugeflow.plans import backup, gold, maintenance, revalidation, silver
from gaugeflow.queries.feeds import Feeds
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.session import run_concurrently
from gaugeflow.sources.brokers import replay
from gaugeflow.sources.scratch import ScratchFolder
from gaugeflow.sources.tables import MONTH_PARTITION_COLUMNS
from gaugeflow.streaming.bronze import land_available

REVISED_RULES_PATH = str(Path(__file__).with_name("revised_rules.toml"))


def silver_readings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert reading messages into silver and return the table with each row's change type."""
    return _upsert_with_change_kind(Feeds(spark, folder), READINGS).select(
        *READING_COLUMNS, "change_kind"
    )


def silver_stations_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert station messages into silver and return the table with each row's change type."""
    stations = _upsert_with_change_kind(Feeds(spark, folder), STATIONS)
    return stations.select("station_id", *STATIONS.attributes, "change_kind")


def silver_warnings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert warning messages into silver and return the table with each row's change type."""
    warnings = _upsert_with_change_kind(Feeds(spark, folder), WARNINGS)
    return warnings.select("flood_id", *WARNINGS.attributes, "change_kind")


def silver_flood_areas_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert flood area messages into silver and return the table with each row's change type."""
    areas = _upsert_with_change_kind(Feeds(spark, folder), FLOOD_AREAS)
    return areas.select("area_id", *FLOOD_AREAS.attributes, "change_kind")


def legacy_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge legacy database readings into the live silver readings and return the table."""
    feeds = Feeds(spark, folder)
    lake = Lakehouse.scratch(spark)
    lake.silver(READINGS).overwrite(feeds.silver(READINGS))
    silver.merge_items(
        lake, READINGS, archives.database_items(feeds.read("legacy_readings"))
    )
    return lake.silver(READINGS).read().select(*READING_COLUMNS)


def silver_revalidation(
    spark: SparkSession, folder: str, config_path: str = REVISED_RULES_PATH
) -> DataFrame:
    """Revalidate readings and warnings against a config file's rules; return what was reclassified."""
    feeds = Feeds(spark, folder)
    lake = Lakehouse.scratch(spark)
    items_by_entity = {entity: feeds.items(entity) for entity in (READINGS, WARNINGS)}
    run_concurrently(
        spark,
        *(
            partial(silver.store_entity, lake, *entry)
            for entry in items_by_entity.items()
        ),
    )
    revised_lake = Lakehouse(spark, lake.storage, load_config(config_path).rules)
    return revalidation.revalidate(revised_lake, items_by_entity)


def backup_and_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Back up silver before and after a merge, then restore and summarize each backup by station."""
    feeds = Feeds(spark, folder)
    lake = Lakehouse.scratch(spark)
    entities = (READINGS, STATIONS)
    backup_dir = ScratchFolder(spark).until_exit().path
    tables = [lake.silver(entity) for entity in entities]
    run_concurrently(
        spark, *(partial(lake.silver(e).overwrite, feeds.silver(e)) for e in entities)
    )
    backup_ids = [backup.create_backup(lake, backup_dir, tables)]
    run_concurrently(
        spark,
        *(partial(silver.merge_bronze, lake, e, feeds.bronze()) for e in entities),
    )
    backup_ids.append(backup.create_backup(lake, backup_dir, tables))

    def restore_and_summarize(backup_id: int) -> DataFrame:
        restored_lake = Lakehouse.scratch(spark)
        backup.restore_backup(restored_lake, backup_dir, backup_id)
        readings, stations = (
            restored_lake.silver(entity).read() for entity in entities
        )
        station_stats = readings.groupBy("station_id").agg(
            count("*").alias("reading_count"),
            F.min("reading_datetime").alias("first_reading"),
            F.max("reading_datetime").alias("last_reading"),
            avg("water_level").alias("avg_water_level"),
        )
        return (
            stations.select("station_id", lit(True).alias("is_listed"), "station_name")
            .join(station_stats, "station_id", "full")
            .fillna({"is_listed": False, "reading_count": 0})
            .select(lit(backup_id).alias("backup_no"), "*")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(restore_and_summarize, n) for n in backup_ids)
        ),
    )


def features_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert reading messages, then incrementally refresh and return the feature table."""
    feeds = Feeds(spark, folder)
    lake = Lakehouse.scratch(spark)

    def build_tables() -> None:
        silver.write_features(
            lake, lake.silver(READINGS).overwrite(feeds.silver(READINGS))
        )

    silver.refresh_features(
        lake, _build_then_merge(build_tables, feeds, lake, READINGS)
    )
    return lake.ml_features.read().drop(*MONTH_PARTITION_COLUMNS)


def write_by_station(spark: SparkSession, folder: str, groups: int = 10) -> DataFrame:
    """Write cleaned readings hash-partitioned by station and return per-station statistics."""
    readings = Feeds(spark, folder).silver(READINGS).select(*READING_COLUMNS)
    path = f"{Lakehouse.scratch(spark).root}/readings_by_station"
    partitioned_df = maintenance.write_hash_partitioned(
        readings, path, "station_id", groups
    ).read()
    return partitioned_df.groupBy("station_id").agg(
        count("*").alias("reading_count"),
        F.min("reading_datetime").alias("first_reading"),
        F.max("reading_datetime").alias("last_reading"),
        F.max("water_level").alias("max_level"),
        count_distinct("group_no").alias("group_count"),
        F.min("group_no").alias("group_no"),
    )


def zorder_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Z-order the water level fact table by station and time; return rows with their file names."""
    lake = Lakehouse.scratch(spark)
    source = lake.fact_water_levels
    key_columns = facts.LEVEL_KEY
    source.overwrite(Feeds(spark, folder).star()[source.name])
    clustered = maintenance.write_z_ordered(
        source, f"{source.path}_clustered", key_columns
    )
    measures = ("water_level", "is_high_risk", "risk_score")
    return clustered.read().select(*key_columns, *measures, "_metadata.file_name")


def table_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold and return row, file and byte counts per fact table and month."""
    return maintenance.storage_report(Feeds(spark, folder).gold_lakehouse())


def _upsert_with_change_kind(feeds: Feeds, entity: Entity) -> DataFrame:
    lake = Lakehouse.scratch(feeds.spark)
    build_table = partial(lake.silver(entity).overwrite, feeds.silver(entity))
    changes_df = _build_then_merge(build_table, feeds, lake, entity).select(
        *entity.key, "change_kind"
    )
    silver_df = lake.silver(entity).read()
    return silver_df.join(changes_df, list(entity.key), "left").fillna(
        {"change_kind": "UNCHANGED"}
    )


def _build_then_merge(
    build_tables: Callable, feeds: Feeds, lake: Lakehouse, entity: Entity
) -> DataFrame:
    """Run the initial load and parse the messages concurrently, then merge the parsed items."""
    _, items = run_concurrently(
        lake.spark, build_tables, partial(silver.unpack, lake, entity, feeds.bronze())
    )
    return silver.merge_items(lake, entity, items)
