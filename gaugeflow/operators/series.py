"""Skew-resistant time series operations that never sort an entire series in one task.

One gauge can account for a large share of all readings, so series are partitioned into weekly
segments. At no more than one row per second, a segment has at most 604,800 rows regardless of
table size. Only a few boundary rows per segment are processed with the rest of their series.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from gaugeflow.functions.numbers import flag
from gaugeflow.functions.times import follows_within, period_index, period_start

SEGMENT_DURATION = timedelta(days=7)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the latest `count` rows per key by `order_by`, treating nulls as earliest.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most
    `count` rows per key, even for skewed keys.
    """
    return _top_n_per_key(
        df, key_cols, [f"{name} DESC NULLS LAST" for name in order_by], count
    )


def earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by `order_by`."""
    return _top_n_per_key(df, key_cols, order_by, count=1)


def with_lag_lead(
    df: DataFrame,
    key_col: str,
    time_col: str,
    offset_specs: Mapping[str, tuple[str, int]],
    by_time: bool = False,
) -> DataFrame:
    """Add columns equivalent to `lag` and `lead` over each series.

    `offset_specs` maps each new column to a source column and a row offset, negative for earlier
    rows. Timestamps must be unique within a series.

    Most rows are resolved within their segment. Rows at segment boundaries are resolved in a
    second pass over only the first and last few rows of each segment.

    With `by_time`, range partitioning gives each task few segments, so the result can be written
    to a date-partitioned table without another shuffle. Sampling the range bounds evaluates `df`
    a second time.
    """
    offsets = [offset for _, offset in offset_specs.values()]
    max_lag = max(0, -min(offsets))
    max_lead = max(0, max(offsets))
    segmented_df, segment_window = _partition_by_segment(
        df, key_col, time_col, by_time=by_time
    )

    def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
        return {name: lead(*spec).over(window) for name, spec in offset_specs.items()}

    def has_neighbours(preceding: int, following: int) -> Column:
        bounds = (
            lag(time_col, preceding).over(segment_window),
            lead(time_col, following).over(segment_window),
        )
        return bounds[0].isNotNull() & bounds[1].isNotNull()

    is_interior = has_neighbours(max_lag, max_lead)
    interior_df = segmented_df.withColumns(
        {**build_offset_columns(segment_window), "is_inner": is_interior}
    ).filter("is_inner")
    is_near_boundary = ~has_neighbours(max_lag + max_lead, max_lag + max_lead)
    boundary_df = (
        segmented_df.withColumns(
            {"is_inner": is_interior, "is_outermost": is_near_boundary}
        )
        .filter("is_outermost")
        .withColumns(
            build_offset_columns(Window.partitionBy(key_col).orderBy(time_col))
        )
        .filter("NOT is_inner")
    )
    if by_time:
        boundary_df = boundary_df.hint("rebalance", "segment")
    output_cols = [*df.columns, *offset_specs]
    return interior_df.select(*output_cols).union(boundary_df.select(*output_cols))


def find_consecutive_runs(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    state: Column,
    max_gap: timedelta,
    min_rows: int = 1,
) -> DataFrame:
    """Find runs of consecutive rows with the same non-null `state` and gaps of at most `max_gap`.

    Returns the key, `first` and `last` timestamps, row count (`rows`) and `peak` value of each run
    with at least `min_rows` rows. Runs are detected within each segment (gaps and islands), then
    merged across segment boundaries.
    """
    # Segments must be at least `max_gap` long, or a run could skip a segment and miss its rows.
    segmented_df, segment_window = _partition_by_segment(
        df.select(key_col, time_col, value_col, state.alias("state")),
        key_col,
        time_col,
        max(SEGMENT_DURATION, max_gap),
    )
    previous_time = lag(time_col).over(segment_window)
    run_flags = {
        "continues": _matches_previous_state(segment_window)
        & follows_within(previous_time, time_col, max_gap),
        "opens_segment": previous_time.isNull(),
        "closes_segment": lead(time_col).over(segment_window).isNull(),
        "is_repeated": lead("state").over(segment_window) == col("state"),
    }
    is_boundary = col("opens_segment") | col("closes_segment")
    # Filter before grouping: if the state rarely repeats, nearly every row is a group in memory.
    is_candidate = (
        is_boundary | col("continues") | col("is_repeated") | lit(min_rows <= 1)
    )
    segment_runs = (
        segmented_df.withColumns(run_flags)
        .filter(isnotnull("state") & is_candidate)
        .withColumn("piece", _run_number(segment_window))
        .groupBy(key_col, "segment", "piece", "state")
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            F.count("*").alias("rows"),
            F.max(value_col).alias("peak"),
            bool_or("opens_segment").alias("opens_segment"),
            bool_or("closes_segment").alias("closes_segment"),
        )
        .filter(is_boundary | (col("rows") >= min_rows))
    )

    # A run that touches no segment boundary is already complete and gets its own window partition.
    series_window = Window.partitionBy(key_col, "finished").orderBy("first")
    adjoins_previous = col("opens_segment") & lag("closes_segment").over(series_window)
    is_within_gap = follows_within(lag("last").over(series_window), "first", max_gap)
    return (
        segment_runs.withColumn("finished", when(~is_boundary, col("first")))
        .withColumn(
            "continues",
            adjoins_previous & _matches_previous_state(series_window) & is_within_gap,
        )
        .withColumn("run", _run_number(series_window))
        .groupBy(key_col, "finished", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rows").alias("rows"),
            F.max("peak").alias("peak"),
        )
        .filter(col("rows") >= min_rows)
        .drop("finished", "run")
    )


def counts_per_period(df: DataFrame, time_col: str, duration: timedelta) -> DataFrame:
    """Return `record_count` per `period_start` over the data's time range, filling gaps with 0."""
    counts = df.groupBy(period_index(time_col, duration).alias("period")).count()
    # Referencing the count here keeps both branches' shuffles identical, so Spark reuses it.
    non_empty_period = when(col("count") > 0, col("period"))
    period_range = counts.agg(
        sequence(F.min(non_empty_period), F.max(non_empty_period)).alias("periods")
    )
    zero_counts = period_range.select(explode("periods"), lit(0))
    return (
        counts.union(zero_counts)
        .groupBy(period_start(col("period"), duration).alias("period_start"))
        .agg(F.sum("count").alias("record_count"))
    )


def _top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    rank = expr(
        f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {', '.join(order_by)})"
    )
    return (
        df.withColumn("key_rank", rank).filter(f"key_rank <= {count}").drop("key_rank")
    )


def _partition_by_segment(
    df: DataFrame,
    key_col: str,
    time_col: str,
    duration: timedelta = SEGMENT_DURATION,
    by_time: bool = False,
) -> tuple[DataFrame, WindowSpec]:
    """Add `segment`, repartition by key and segment, and return the result with its window spec."""
    segmented_df = df.withColumn("segment", period_index(time_col, duration))
    partitioned_df = (
        segmented_df.repartitionByRange("segment", key_col)
        if by_time
        else segmented_df.repartition(key_col, "segment")
    )
    return partitioned_df, Window.partitionBy(key_col, "segment").orderBy(time_col)


def _matches_previous_state(window: WindowSpec) -> Column:
    return lag("state").over(window) == col("state")


def _run_number(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(1 - flag(col("continues"))).over(cumulative_window)
