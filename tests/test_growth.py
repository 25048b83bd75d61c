"""Scalability tests for shuffle volume, memory use and partitioning in expensive jobs."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    sin,
    spark_partition_id,
    unix_seconds,
)

from gaugeflow import schemas, session
from gaugeflow.operators import faults, features, models, travel_times
from gaugeflow.operators.entities import READINGS
from gaugeflow.plans import revalidation, silver, training
from gaugeflow.queries.feeds import Feeds
from tests.build import at, make_df, make_reading_item, collect_tuples
from tests.compare import assert_same_rows
from tests.work import measured


def make_readings_df(
    spark, num_stations: int, readings_per_station: int, seconds: int = 900
):
    """Generate synthetic station readings at fixed intervals, starting on 2025-01-01."""
    return spark.range(num_stations * readings_per_station, numPartitions=2).select(
        concat(lit("S"), col("id") % num_stations).alias("station_id"),
        expr(
            f"timestamp_seconds(1735689600 + id DIV {num_stations} * {seconds}) reading_datetime"
        ),
        F.round(sin(col("id") * col("id")), 3).alias("water_level"),
    )


def test_write_features_shuffles_readings_once(spark, lake, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    readings = make_readings_df(spark, 4, 1000)
    with measured(spark) as metrics:
        features_df = silver.write_features(lake, readings)
    assert metrics.shuffled < 1.1 * 4000
    assert_same_rows(features_df, features.centred_features(readings))


def test_shuffle_partitions_scale_with_table_size(spark):
    isolated_spark = spark.newSession()
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    for partitions, expected in ((1, None), (100, "100"), (50, "100")):
        session.configure_partition_sizing(
            isolated_spark, partitions * session.BYTES_PER_PARTITION
        )
        assert isolated_spark.conf.get(config_key, None) == expected


def test_travel_times_returns_all_pairs_without_shuffling_pairs_or_lags(spark):
    readings = make_readings_df(spark, 140, 30, seconds=3600)
    stations = spark.range(140).selectExpr(
        "concat('S', id) AS station_id", "'LONG' AS river_name"
    )
    with measured(spark) as metrics:
        actual = collect_tuples(travel_times.travel_times(readings, stations))
    assert len({row[:2] for row in actual}) == len(actual) == 140 * 139 // 2
    assert metrics.shuffled < 4 * 140 * 30

    series = {}
    for station, _, level in collect_tuples(readings):
        series.setdefault(station, []).append(level)
    for a, b, _, *best_lag_stats in actual[::97]:
        expected = []
        for lag in range(-6, 7):
            level_pairs = [
                (series[a][h], series[b][h + lag])
                for h in range(30)
                if 0 <= h + lag < 30
            ]
            expected.append(
                [lag, np.corrcoef(level_pairs, rowvar=False)[0, 1], len(level_pairs)]
            )
        assert a < b
        assert best_lag_stats == pytest.approx(
            max(expected, key=lambda row: row[1]), abs=1e-12
        )


def test_scoring_does_not_replicate_changed_periods_per_salt(spark, lake, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [make_reading_item(f"S{i}", at(), 1.0) for i in range(100)]
    items = make_df(spark, schemas.READING_ITEMS, rows)
    readings = lake.silver(READINGS).overwrite(READINGS.current(items))
    model = models.fit_forecast(models.build_forecast_examples(readings).limit(0))
    with measured(spark) as metrics:
        training.refresh_predictions(lake, model, at(), readings)
    assert (
        collect_tuples(lake.level_predictions.read(), "predicted_level")
        == [(1.0,)] * 100
    )
    assert metrics.shuffled < 50 * 100


def test_revalidation_shuffles_source_and_stored_rows_once_each(spark, lake):
    rows = [make_reading_item("A", at(minutes=minute), 1.0) for minute in range(1000)]
    items = lake.items(READINGS).overwrite(make_df(spark, schemas.READING_ITEMS, rows))
    silver.store_entity(lake, READINGS, items)
    with measured(spark) as metrics:
        report = revalidation.revalidate(lake, {READINGS: items})
    assert collect_tuples(report) == [("readings", 0, 0, 0, 0, 0, 0, 1000)]
    assert metrics.shuffled < 2.1 * 1000


def test_stuck_sensors_uses_no_more_memory_for_varying_than_constant_levels(spark):
    constant_df = make_readings_df(spark, 1, 200_000, seconds=1).withColumn(
        "water_level", lit(1.0)
    )
    varying_df = constant_df.withColumn(
        "water_level", unix_seconds("reading_datetime") % 7 / 10
    )
    with measured(spark) as constant_metrics:
        assert collect_tuples(faults.stuck_sensors(constant_df), "reading_count") == [
            (200_000,)
        ]
    with measured(spark) as varying_metrics:
        assert collect_tuples(faults.stuck_sensors(varying_df), "reading_count") == []
    assert varying_metrics.memory <= constant_metrics.memory


def test_large_feed_is_read_in_multiple_partitions_despite_low_parallelism(
    spark, tmp_path
):
    levels = pa.table({"level_value": np.random.default_rng(0).random(2_000_000)})
    pq.write_table(levels, tmp_path / "reading_items.parquet", row_group_size=100_000)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    items = Feeds(isolated_spark, str(tmp_path)).items(READINGS)
    partition_sizes = [
        size for _, size in items.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000_000
    assert max(partition_sizes) < 1_000_000
