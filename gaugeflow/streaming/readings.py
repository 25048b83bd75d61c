"""Streaming jobs for readings: silver merges, deduplication, forecast scoring and alerts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct
from pyspark.sql.streaming import StreamingQuery

from gaugeflow import schemas
from gaugeflow.config import Streaming
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import payloads
from gaugeflow.operators.entities import READINGS, STATIONS, Entity
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.series import earliest_per_key
from gaugeflow.plans import training
from gaugeflow.plans.silver import merge_bronze
from gaugeflow.sources.brokers import Broker
from gaugeflow.sources.scratch import materialize, materialized
from gaugeflow.streaming.runner import start, start_stateful_stream, build_upsert_writer


def start_silver_merge(
    lake: Lakehouse, broker: Broker, config: Streaming, entity: Entity = READINGS
) -> StreamingQuery:
    """Maintain an entity's silver and quarantine tables.

    The table itself is the state, so late data is never dropped and batch retries are idempotent.
    """

    def merge_batch(messages: DataFrame, _: int) -> None:
        merge_bronze(lake, entity, payloads.to_bronze(messages))

    writer = broker.stream(entity.topics, config.batch_limit).writeStream.foreachBatch(
        merge_batch
    )
    return start(writer, lake, f"silver_{entity.name}", config)


def start_deduplication(
    lake: Lakehouse, broker: Broker, config: Streaming
) -> StreamingQuery:
    """Append the first occurrence of each valid reading to a table, dropping later duplicates.

    `dropDuplicates` would keep an arbitrary duplicate within a batch, and would either hold every
    key in memory or evict old ones. This deduplicates against the target table instead, reading
    only the days and stations present in the batch.
    """

    def deduplicate_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(
            earliest_per_key(batch_df, READINGS.key, READINGS.version)
        ) as deduped_df:
            lake.first_readings.append_new(deduped_df, READINGS.key)

    readings = _parse_valid_readings(
        lake, broker.stream(READINGS.topics, config.batch_limit)
    )
    return start(
        readings.writeStream.foreachBatch(deduplicate_batch),
        lake,
        "first_readings",
        config,
    )


def start_latest_readings(
    lake: Lakehouse, broker: Broker, config: Streaming
) -> StreamingQuery:
    """Maintain the latest reading per station, for live dashboards that cannot wait for silver.

    The state is one row per station, and readings are partially aggregated before the shuffle.
    """
    latest_reading = F.max(
        struct("reading_datetime", *READINGS.version, "water_level")
    ).alias("newest")
    readings = _parse_valid_readings(
        lake, broker.stream(READINGS.topics, config.batch_limit)
    )
    latest_df = (
        readings.groupBy("station_id")
        .agg(latest_reading)
        .select("station_id", "newest.*")
    )
    table = lake.latest_readings
    num_partitions = lake.spark.sparkContext.defaultParallelism
    return start_stateful_stream(
        build_upsert_writer(latest_df, table, ["station_id"]),
        lake,
        table.name,
        config,
        num_partitions,
    )


def start_forecast_scoring(
    lake: Lakehouse,
    broker: Broker,
    config: Streaming,
    since: datetime,
    model_path: str | None = None,
) -> StreamingQuery:
    """Merge readings into silver and refresh a saved model's predictions from `since` onward.

    Use this instead of `start_silver_merge` for readings. The latest model version under
    `model_path` is loaded at startup. The path defaults to the lakehouse's level forecast model.
    """
    model = training.load_model(
        lake.spark, model_path or lake.model_path(training.FORECAST_MODEL_NAME)
    )
    if lake.level_predictions.read().isEmpty():
        training.write_predictions(lake, model, since)

    def score_batch(messages: DataFrame, _: int) -> None:
        merged_df = merge_bronze(lake, READINGS, payloads.to_bronze(messages))
        # When a batch is retried, its readings may already be stored but not yet scored.
        readings_to_score = merged_df.filter("change_kind != 'UNCHANGED' OR was_stored")
        training.refresh_predictions(lake, model, since, readings_to_score)

    writer = broker.stream(
        READINGS.topics, config.batch_limit
    ).writeStream.foreachBatch(score_batch)
    return start(writer, lake, lake.level_predictions.name, config)


def start_level_alerts(
    lake: Lakehouse, broker: Broker, config: Streaming, default_threshold: float = 5.0
) -> StreamingQuery:
    """Append an alert for each live reading above its station's typical high.

    Thresholds come from the silver stations table. Unknown stations and those without a typical
    high use the default. While that table is being overwritten, its last snapshot is used. Each
    batch overwrites its own partition of the alerts table, so retries are idempotent.
    """
    snapshot_files, thresholds = None, None

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal snapshot_files, thresholds
        stations = lake.silver(STATIONS).read().select("station_id", "typical_high")
        current_files = set(stations.inputFiles())
        if thresholds is None or current_files not in (set(), snapshot_files):
            thresholds, snapshot_files = materialize(stations), current_files
        alerts = (
            lookup_join(
                batch_df,
                thresholds,
                ["station_id"],
                ["kafka_offset", "item_pos"],
                "left",
            )
            .withColumn(
                "threshold", coalesce("typical_high", lit(float(default_threshold)))
            )
            .filter("water_level > threshold")
            .withColumn("batch_no", lit(batch_id).cast("bigint"))
        )
        lake.level_alerts.overwrite_partitions(alerts)

    readings = _parse_valid_readings(
        lake, broker.stream([schemas.LIVE_READINGS_TOPIC], config.batch_limit)
    )
    return start(
        readings.writeStream.foreachBatch(write_alerts),
        lake,
        lake.level_alerts.name,
        config,
    )


def _parse_valid_readings(lake: Lakehouse, messages: DataFrame) -> DataFrame:
    return lake.ruled(READINGS).valid(READINGS.items(payloads.to_bronze(messages)))
