"""Tests for fetching, publishing and archive loading. No network connections are opened."""

import io
import os
import urllib.error
from datetime import date

import pytest
from pyspark.sql.functions import col
from gaugeflow.plans import silver
from gaugeflow.sources import brokers
from tests.build import at, make_df, make_messages_df, collect_tuples

REQUEST = {
    "request_id": 1,
    "endpoint": "id/stations/a b/readings",
    "query_string": "x=1",
}
OUTGOING_MESSAGES_DDL = "topic string, msg_key binary, payload binary, turn int"


def make_http_error(status, **headers):
    http_headers = {name.replace("_", "-"): value for name, value in headers.items()}
    return urllib.error.HTTPError("", status, "", http_headers, None)


def test_publish_assigns_contiguous_offsets_and_preserves_per_key_order(
    spark, broker, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    messages = [
        ("t", bytes([seq % 5 * (seq % 2)]), b"%03d" % seq, seq) for seq in range(200)
    ]
    for batch in (messages[:150], messages[150:]):
        broker.publish(
            make_df(spark, OUTGOING_MESSAGES_DDL, batch[::-1]), order=["turn"]
        )
    published_pdf = broker.read().toArrow().to_pandas().sort_values("msg_offset")
    assert len(published_pdf) == len(messages)
    for _, partition_pdf in published_pdf.groupby("msg_partition"):
        assert list(partition_pdf.msg_offset) == list(range(len(partition_pdf)))
    for _, key_pdf in published_pdf.groupby("msg_key"):
        assert key_pdf.msg_partition.nunique() == 1
        assert key_pdf.payload.is_monotonic_increasing


def test_offsets_account_for_new_files_with_old_modification_times(spark, tmp_path):
    broker = brokers.FolderBroker(spark, str(tmp_path / "topics"), partitions=1)
    outgoing_df = make_df(spark, OUTGOING_MESSAGES_DDL, [("t", None, b"x", 0)])
    broker.publish(outgoing_df)
    broker.publish(outgoing_df)
    files_before = set(tmp_path.glob("topics/*.parquet"))
    broker.deliver(broker.read().withColumn("msg_offset", col("msg_offset") + 2))
    for new_file in set(tmp_path.glob("topics/*.parquet")) - files_before:
        os.utime(new_file, (1000, 1000))
    broker.publish(outgoing_df)
    assert collect_tuples(broker.read(), "msg_offset") == [
        (offset,) for offset in range(5)
    ]


def test_kafka_read_options_start_from_earliest_and_tolerate_data_loss(spark):
    kafka = brokers.open_broker(
        spark, "kafka://one:9092,two:9092", {"minPartitions": "64"}
    )
    assert kafka.read_options(["stations", "flood-areas"], batch_limit=500) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "stations,flood-areas",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "64",
    }


def test_messages_round_trip_through_kafka_records(spark):
    records_df = brokers.to_kafka(
        make_df(spark, OUTGOING_MESSAGES_DDL, [("t", b"key", b"body", 1)]), ["turn"]
    )
    received_df = records_df.selectExpr(
        "*", "2 AS partition", "7L AS offset", "now() AS timestamp"
    )
    messages_df = brokers.from_kafka(received_df)
    assert messages_df.dtypes == make_messages_df(spark).dtypes
    assert collect_tuples(messages_df.drop("broker_time")) == [
        (7, "t", 2, b"key", b"body")
    ]
