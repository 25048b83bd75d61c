"""Table maintenance jobs: compaction, clustering and retention."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, count, lit, pmod, struct, xxhash64

from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators.changes import month_ends
from gaugeflow.operators.entities import ENTITIES, READINGS
from gaugeflow.operators.zorder import with_z_value
from gaugeflow.plans.silver import compact_confirmations
from gaugeflow.sources import files
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import MONTH_PARTITION_COLUMNS, Table
from gaugeflow.streaming.runner import FEATURES_READER, GOLD_READER

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Retention period in years for each layer; bronze is retained indefinitely.
RETENTION_YEARS = {"bronze": None, "silver": 2, "gold": 5}

# How long change log entries are retained behind the slowest consumer's checkpoint.
CHANGE_LOG_RETENTION = timedelta(days=7)


def file_stats(table: Table) -> DataFrame:
    """Return `rows`, `files` and `bytes` per partition, excluding files with no rows."""
    return (
        table.read()
        .groupBy(*table.partition_by, "_metadata.file_path", "_metadata.file_size")
        .count()
        .groupBy(*table.partition_by)
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the partitions that exceed the target file count for their size.

    Returns every partition's row, file and byte counts before and after compaction.
    """
    table.recover()
    # A struct makes the join null-safe and also provides a join key for unpartitioned tables.
    partition_key = struct(lit(0).alias("table"), *table.partition_by)
    before = materialize(file_stats(table).withColumn("partition", partition_key))
    target_files = _target_file_count(target_bytes).alias("wanted")
    fragmented = before.filter(col("files") > target_files).select(
        "partition", target_files
    )
    table.compact(
        {tuple(row.partition[1:]): row.wanted for row in fragmented.collect()}
    )

    after = file_stats(table).withColumn("partition", partition_key)
    stats_by_phase = {"before": before, "after": after}
    return before.join(after, "partition").select(
        *(before[name] for name in table.partition_by),
        *(
            stats[metric].alias(f"{metric}_{phase}")
            for metric in ("rows", "files", "bytes")
            for phase, stats in stats_by_phase.items()
        ),
    )


def compact_lakehouse(lake: Lakehouse) -> DataFrame:
    """Compact the tables written by merges and streams, and return their statistics by month."""
    compact_confirmations(lake)

    def compact_and_summarize(table: Table) -> DataFrame:
        stats = compact(table.folders)
        # Quarantine tables are unregistered and share their names with registered silver tables.
        if table not in map(lake.quarantine, ENTITIES):
            lake.catalog.refresh(table)
        metrics = (
            name for name in stats.columns if name not in table.folders.partition_by
        )
        return stats.groupBy(*MONTH_PARTITION_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    return _map_incremental_tables(lake, compact_and_summarize)


def storage_report(lake: Lakehouse) -> DataFrame:
    """Report each incremental table's size by month, flagging months that need compaction."""
    size_aggs = [F.sum(name).alias(name) for name in ("rows", "files", "bytes")]
    needs_compaction = bool_or(
        col("files") > _target_file_count(TARGET_FILE_BYTES)
    ).alias("needs_compaction")
    return _map_incremental_tables(
        lake,
        lambda table: file_stats(table.folders)
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(*size_aggs, needs_compaction),
    )


def write_z_ordered(
    source: Table,
    path: str,
    columns: Sequence[str],
    min_files: int = 32,
    target_bytes: int = TARGET_FILE_BYTES,
) -> Table:
    """Write an unpartitioned, Z-ordered copy so each file covers a narrow range of each column.

    The source is only read, so it stays available throughout. `path` must be a new directory.
    """
    target = replace(source, path=path, partition_by=(), sort_by=(), slice_hours=None)
    if files.is_subpath(source.spark, path, source.path):
        raise ValueError("the clustered copy needs a folder apart from its source")
    source_bytes = files.total_bytes(source.spark, source.path)
    file_count = max(min_files, math.ceil(source_bytes / target_bytes))
    # Use enough bits for at least 16 Z-order cells per file.
    bits = math.ceil((math.log2(file_count) + 4) / len(columns))

    def apply_z_order(df: DataFrame) -> DataFrame:
        sort_keys = ("z_value", *columns)
        partitioned = with_z_value(df, columns, bits).repartitionByRange(
            file_count, *sort_keys
        )
        return partitioned.sortWithinPartitions(*sort_keys).drop("z_value")

    target.create(source.read(), apply_z_order)
    return target


def write_hash_partitioned(
    df: DataFrame, path: str, key: str, groups: int = 10
) -> Table:
    """Write a new table, hash-partitioned on `key` into `groups` partitions.

    A partition can have multiple files, so a skewed key is still written by multiple tasks.
    """
    bucketed = df.withColumn("group_no", pmod(xxhash64(key), lit(groups)).cast("int"))
    table = Table(
        df.sparkSession, path, bucketed.schema.toDDL(), ("group_no",), sort_by=(key,)
    )
    table.create(bucketed)
    return table


def get_retention_cutoff(layer: str, as_of: date) -> date | None:
    """Return the earliest date a layer retains, or None if its retention is unlimited."""
    years = RETENTION_YEARS[layer]
    if years is None:
        return None
    is_leap_day = (as_of.month, as_of.day) == (2, 29)
    return as_of.replace(year=as_of.year - years, day=28 if is_leap_day else as_of.day)


def delete_expired_rows(table: Table, cutoff: date | None) -> None:
    """Delete rows dated before `cutoff` from a table partitioned by year and month.

    Fully expired years and months are truncated without reading their data. Only the month
    containing the cutoff is rewritten. Rows with a null date are retained.
    """
    if table.partition_by != MONTH_PARTITION_COLUMNS or table.dated_by is None:
        raise ValueError(
            f"{table.name} is not partitioned by the year and month of a column"
        )
    if cutoff is None:
        return
    table.recover()
    cutoff_month = (cutoff.year, cutoff.month)
    is_expired = table.is_before(cutoff)
    is_expired_month = (
        col("year") * 100 + col("month") < cutoff.year * 100 + cutoff.month
    )
    expired_months = table.partitions_of(table.read().filter(is_expired_month))
    for partition in {
        month[:1] if month[0] < cutoff.year else month for month in expired_months
    }:
        table.truncate(partition)
    if not table.read([cutoff_month]).filter(is_expired).isEmpty():
        table.rewrite([cutoff_month], lambda df: df.filter(~is_expired))


def apply_retention(lake: Lakehouse, as_of: date) -> None:
    """Delete expired data from the time-based silver and gold tables and the change logs.

    Cutoffs are recorded first so that later gold builds do not treat silver as the full history.
    """
    tables_by_layer = {
        "silver": (
            lake.confirmations,
            lake.silver(READINGS),
            lake.ml_features,
            lake.measure_series,
        ),
        "gold": (
            lake.fact_water_levels,
            lake.fact_daily_summary,
            lake.fact_flood_events,
        ),
    }
    for layer, tables in tables_by_layer.items():
        lake.note(f"{layer}_expired", get_retention_cutoff(layer, as_of).isoformat())
        for table in tables:
            delete_expired_rows(table, get_retention_cutoff(layer, as_of))
            lake.catalog.refresh(table)
    _expire_month_ends(lake, get_retention_cutoff("silver", as_of))
    if checkpoint := min(
        lake.noted(reader) or "" for reader in (FEATURES_READER, GOLD_READER)
    ):
        for entity in ENTITIES:
            lake.change_log(entity).clear_before(
                date.fromisoformat(checkpoint) - CHANGE_LOG_RETENTION
            )

    is_retained = col("full_date") >= get_retention_cutoff("gold", as_of)
    if not lake.dashboard_summary.read().filter(~is_retained).isEmpty():
        lake.dashboard_summary.rewrite([()], lambda df: df.filter(is_retained))
        lake.catalog.refresh(lake.dashboard_summary)


def _expire_month_ends(lake: Lakehouse, cutoff: date) -> None:
    """Expire `month_ends` rows, recomputing the cutoff month since its first readings changed."""
    table = lake.month_ends
    cutoff_partitions = [(cutoff.year, cutoff.month)]
    if not table.read().filter(table.is_before(cutoff)).isEmpty():
        table.rewrite(
            cutoff_partitions,
            lambda _: month_ends(lake.silver(READINGS).read(cutoff_partitions)),
        )
        delete_expired_rows(table, cutoff)


def _target_file_count(target_bytes: int) -> Column:
    """Return the target file count for a partition, based on its `bytes` column."""
    return ceil(col("bytes") / target_bytes)


def _map_incremental_tables(
    lake: Lakehouse, job: Callable[[Table], DataFrame]
) -> DataFrame:
    incremental_tables = (
        lake.silver(READINGS),
        lake.first_readings,
        lake.ml_features,
        lake.fact_water_levels,
        lake.fact_daily_summary,
        lake.fact_flood_events,
        lake.level_predictions,
        *map(lake.quarantine, ENTITIES),
    )
    tables = {
        table.path.removeprefix(f"{lake.root}/"): table
        for table in incremental_tables
        if table.exists()
    }
    if not tables:
        raise FileNotFoundError(f"there are no silver or gold tables in {lake.root}")
    results = (
        job(tables[name]).select(lit(name).alias("table_name"), "*") for name in tables
    )
    return reduce(DataFrame.union, results)
