"""Silver layer jobs: full rebuilds from bronze and incremental merges."""

import logging
from contextlib import nullcontext
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_micros, unix_micros

from gaugeflow import schemas
from gaugeflow.functions.times import month_columns
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import archives, changes, features, measures, validation
from gaugeflow.operators.entities import ENTITIES, READINGS, Entity
from gaugeflow.operators.series import latest_per_key
from gaugeflow.plans.runs import Flow
from gaugeflow.session import run_concurrently, fits_broadcast, create_small_dataframe
from gaugeflow.sources.scratch import materialized
from gaugeflow.sources.tables import as_is
from gaugeflow.streaming.runner import (
    FEATURES_READER,
    consume_new_rows,
    consume_changes,
)

log = logging.getLogger(__name__)


class EmptyTable(ValueError):
    """Raised when there are no readings, which indicates an upstream failure."""


def build_silver(lake: Lakehouse) -> Flow:
    """Rebuild the silver, quarantine and feature tables from the full bronze history.

    Responses are parsed once into item tables, which all later steps read. Every output is
    overwritten, so the job is safe to retry after any failure. Each topic's high-water mark is
    saved at the end as the starting point for the next incremental update.
    """
    bronze = {entity: lake.read_bronze(entity.topics) for entity in ENTITIES}
    max_micros = F.max(unix_micros("processing_timestamp"))
    watermarks = (
        reduce(DataFrame.union, bronze.values()).groupBy("kafka_topic").agg(max_micros)
    )

    def write_entity(entity: Entity) -> DataFrame:
        written = store_entity(lake, entity, items[entity])
        lake.catalog.refresh(lake.silver(entity))
        if entity is READINGS:
            write_features(lake, written)
        return written

    unpack_tasks = (
        partial(unpack_all, lake, entity, bronze[entity]) for entity in ENTITIES
    )
    watermark_rows, *unpacked = run_concurrently(
        lake.spark, watermarks.collect, *unpack_tasks
    )
    items = dict(zip(ENTITIES, unpacked))
    if items[READINGS].isEmpty():
        raise EmptyTable("there are no readings")
    level_range = lake.ruled(READINGS).bounds("water_level")
    validate = partial(validate_readings, READINGS.clean(items[READINGS]), level_range)
    *tables, _ = run_concurrently(
        lake.spark, *(partial(write_entity, entity) for entity in ENTITIES), validate
    )
    for topic, micros in watermark_rows:
        lake.note(f"{topic}_built", f"{micros:020}")
    return Flow.count(unpacked, tables)


def update_silver(lake: Lakehouse) -> Flow:
    """Merge unprocessed bronze files into silver and refresh the features.

    Reads of bronze and the change log are checkpointed, so each response is parsed once and the
    next run resumes after a failure. File statistics are used to skip files already covered by a
    full build. Returns the counts of input items and changed rows.
    """

    def stream_since_last_build(topic: str) -> DataFrame:
        high_water_mark = timestamp_micros(lit(int(lake.noted(f"{topic}_built") or 0)))
        return (
            lake.bronze(topic)
            .stream()
            .filter(col("processing_timestamp") > high_water_mark)
        )

    def merge_batch(entity: Entity, bronze: DataFrame) -> Flow:
        if bronze.isEmpty():
            return Flow()
        items = unpack(lake, entity, bronze)
        return Flow.count(
            [items], [changes.only_changed(merge_items(lake, entity, items))]
        )

    def update_entity(entity: Entity) -> Flow:
        bronze = reduce(DataFrame.union, map(stream_since_last_build, entity.topics))
        flows = consume_new_rows(
            bronze, partial(merge_batch, entity), lake, f"merged_{entity.name}"
        )
        if entity is READINGS:
            consume_changes(partial(refresh_features, lake), lake, FEATURES_READER)
        return Flow.total(flows)

    return Flow.total(
        run_concurrently(
            lake.spark, *(partial(update_entity, entity) for entity in ENTITIES)
        )
    )


def register_silver(lake: Lakehouse) -> None:
    """Register the silver tables and the feature table in the catalog."""
    for table in (*map(lake.silver, ENTITIES), lake.ml_features, lake.measure_series):
        lake.catalog.register_table(table)


def store_entity(lake: Lakehouse, entity: Entity, items: DataFrame) -> DataFrame:
    """Overwrite an entity's silver and quarantine tables from `items` and return the silver rows."""
    written, _ = run_concurrently(
        lake.spark,
        lambda: lake.silver(entity).overwrite(lake.ruled(entity).current(items)),
        lambda: lake.quarantine(entity).overwrite(
            build_quarantine_rows(lake, entity, items)
        ),
    )
    if entity is READINGS:
        lake.confirmations.clear()
    return written


def write_features(lake: Lakehouse, readings: DataFrame) -> DataFrame:
    """Overwrite and register the feature table, then return it from the catalog."""
    lake.month_ends.clear()
    # Small inputs are cheap to reshuffle, which compacts them into one file per slice.
    table = lake.ml_features
    is_large = not fits_broadcast(readings)
    feature_rows = features.centred_features(readings, by_time=is_large)
    table.overwrite(feature_rows, table.sorted_layout if is_large else None)
    return lake.catalog.register_table(table)


def write_measure_series(
    lake: Lakehouse, items: DataFrame, stations: DataFrame
) -> DataFrame:
    """Rebuild the per-measure time series table from all reading items and return it."""
    _append_to_quarantine(lake, READINGS, items)
    series = measures.measure_series(lake.ruled(READINGS), items, stations)
    return lake.measure_series.overwrite(series)


def validate_and_quarantine(
    lake: Lakehouse, entity: Entity, items: DataFrame
) -> DataFrame:
    """Quarantine invalid items, skipping any already quarantined, and return the valid items."""
    _append_to_quarantine(lake, entity, items)
    return lake.ruled(entity).valid(items)


def unpack(lake: Lakehouse, entity: Entity, bronze: DataFrame) -> DataFrame:
    """Return an entity's items from bronze rows, persisting them so each response is parsed once."""
    return lake.items(entity).overwrite(entity.items(bronze), layout=as_is)


def unpack_all(
    lake: Lakehouse, entity: Entity, bronze: DataFrame | None = None
) -> DataFrame:
    """Persist and return an entity's items from all of bronze and, for readings, the archives."""
    items = entity.items(lake.read_bronze(entity.topics) if bronze is None else bronze)
    if entity is READINGS:
        items = reduce(DataFrame.unionByName, _read_archived_items(lake), items)
    return lake.items(entity).overwrite(items, layout=as_is)


def merge_bronze(lake: Lakehouse, entity: Entity, bronze: DataFrame) -> DataFrame:
    """Unpack bronze rows and merge their items into silver with `merge_items`."""
    return merge_items(lake, entity, unpack(lake, entity, bronze))


def merge_archives(lake: Lakehouse) -> None:
    """Merge readings loaded from CSV archives or the legacy database into silver."""
    for items in _read_archived_items(lake):
        merge_items(lake, READINGS, items)


def merge_items(lake: Lakehouse, entity: Entity, items: DataFrame) -> DataFrame:
    """Upsert new items into an entity's silver table. The merge is idempotent and order-independent.

    The merged row for each key in the valid items is appended to the change log and returned.
    The log is written first, so consumers still receive the changes if the run fails.

    Most redelivered readings only confirm an existing level. Their newer lineage must be kept to
    stop an older revision from overwriting them. It is appended to `confirmations` to avoid
    rewriting unchanged readings.
    """
    table = lake.silver(entity)
    is_readings = entity is READINGS

    def upsert_valid_items() -> DataFrame:
        table.recover()
        incoming = lake.ruled(entity).valid(items)
        existing = table.read_overlapping(incoming)
        if is_readings:
            existing = existing.union(lake.confirmations.read_overlapping(incoming))
        merged = lake.change_log(entity).add(
            changes.merged_rows(entity, existing, incoming), as_is
        )
        pending = merged.filter("NOT was_stored")
        is_insert = col("change_kind") == "INSERTED"
        if is_readings:
            run_concurrently(
                lake.spark,
                lambda: table.upsert(
                    changes.only_changed(merged), entity.key, is_insert
                ),
                lambda: lake.confirmations.append(
                    pending.filter("change_kind = 'UNCHANGED'")
                ),
            )
        else:
            table.upsert(pending, entity.key, is_insert)
        lake.catalog.refresh(table)
        return merged

    merged, _ = run_concurrently(
        lake.spark,
        upsert_valid_items,
        partial(_append_to_quarantine, lake, entity, items),
    )
    return merged


def read_confirmed_readings(lake: Lakehouse) -> DataFrame:
    """Return the silver readings, each with the lineage of its latest confirming delivery."""
    combined = lake.silver(READINGS).read().union(lake.confirmations.read())
    return latest_per_key(combined, READINGS.key, READINGS.version)


def compact_confirmations(lake: Lakehouse) -> None:
    """Merge the lineage in `confirmations` into the readings, then clear that table to limit its size."""
    table = lake.silver(READINGS)
    confirmations = lake.confirmations.read()
    table.rewrite(
        table.partitions_of(confirmations),
        lambda existing: latest_per_key(
            existing.union(confirmations), READINGS.key, READINGS.version
        ),
    )
    lake.confirmations.clear()
    lake.catalog.refresh(table)


def refresh_features(lake: Lakehouse, merged: DataFrame) -> None:
    """Recompute features for inserted and updated readings and the adjacent readings they affect."""
    readings = lake.silver(READINGS).read()
    changed = changes.only_changed(merged)
    if not lake.ml_features.exists():
        write_features(lake, readings)
        return
    if changed.isEmpty():
        return
    month_ends = lake.month_ends
    month_ends.recover()
    if month_ends.read().isEmpty():
        month_ends.rewrite([()], lambda _: changes.month_ends(readings))
    with materialized(
        changes.features_around(readings, month_ends.read(), changed)
    ) as updates:

        def update_month_ends(existing: DataFrame) -> DataFrame:
            unchanged = existing.join(updates, list(READINGS.key), "left_anti")
            return changes.month_ends(
                unchanged.unionByName(updates.select(*existing.columns))
            )

        run_concurrently(
            lake.spark,
            lambda: lake.ml_features.merge(updates, READINGS.key),
            lambda: month_ends.rewrite(
                month_ends.partitions_of(updates), update_month_ends
            ),
        )
    lake.catalog.refresh(lake.ml_features)


def validate_readings(
    readings: DataFrame, level_range: tuple[float, float] = schemas.LEVEL_BOUNDS
) -> DataFrame:
    """Return a one-row data quality summary of typed readings.

    Raises `EmptyTable` if there are no readings. Other issues are logged as warnings.
    """
    summary = validation.summarize_reading_quality(readings, level_range=level_range)
    metrics = summary.first().asDict()
    if not metrics["record_count"]:
        raise EmptyTable("there are no readings")
    if metrics["warning_count"]:
        log.warning(
            "readings have nulls, repeated keys or impossible levels: %s", metrics
        )
    return create_small_dataframe(readings.sparkSession, [metrics], summary.schema)


def reconcile_row_counts(lake: Lakehouse) -> DataFrame:
    """Return input, quarantined, superseded and output row counts per table after a full build."""

    def count_rows(table_name: str, **dfs: DataFrame) -> DataFrame:
        tagged = (df.select(lit(label).alias("part")) for label, df in dfs.items())
        count_exprs = (
            count_if(col("part") == label).alias(label)
            for label in ("rows_in", "quarantined", "rows_out")
        )
        return reduce(DataFrame.union, tagged).agg(
            lit(table_name).alias("table_name"), *count_exprs
        )

    table_counts = [
        count_rows(
            entity.name,
            rows_in=lake.items(entity).read(),
            quarantined=lake.quarantine(entity).read(),
            rows_out=lake.silver(entity).read(),
        )
        for entity in ENTITIES
    ]
    readings = lake.silver(READINGS).read()
    table_counts.append(
        count_rows("ml_features", rows_in=readings, rows_out=lake.ml_features.read())
    )
    superseded = col("rows_in") - col("quarantined") - col("rows_out")
    return reduce(DataFrame.union, table_counts).select(
        "table_name",
        "rows_in",
        "quarantined",
        superseded.alias("superseded"),
        "rows_out",
    )


def build_quarantine_rows(
    lake: Lakehouse, entity: Entity, items: DataFrame
) -> DataFrame:
    """Return the items that fail the current validation rules as quarantine table rows."""
    return (
        lake.ruled(entity).invalid(items).withColumns(month_columns("kafka_timestamp"))
    )


def _read_archived_items(lake: Lakehouse) -> list[DataFrame]:
    sources = (
        (lake.archive_readings, archives.csv_items),
        (lake.legacy_readings, archives.database_items),
    )
    return [to_items(table.read()) for table, to_items in sources if table.exists()]


def _append_to_quarantine(lake: Lakehouse, entity: Entity, items: DataFrame) -> None:
    table = lake.quarantine(entity)
    invalid = build_quarantine_rows(lake, entity, items)
    # Deduplicating against existing rows takes several passes, so materialize to validate only once.
    with (
        materialized(invalid) if table.exists() else nullcontext(invalid)
    ) as quarantine_rows:
        table.append_new(quarantine_rows, schemas.DELIVERY_ORDER)
