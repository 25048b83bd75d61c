"""Convert broker messages to bronze rows and parse raw API responses into items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    current_timestamp,
    dayofmonth,
    lit,
    month,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    when,
    year,
)

from gaugeflow import schemas
from gaugeflow.functions import documents
from gaugeflow.functions.text import uri_id
from gaugeflow.functions.times import format_instant, utc_date

MESSAGE_LINEAGE_COLUMNS = (
    "kafka_topic",
    "kafka_partition",
    "kafka_offset",
    "kafka_timestamp",
)

# Spark cannot read a JSON string longer than 20 million UTF-16 code units, and a character takes
# up to two. Payloads with more characters than this are therefore archived in chunks.
ARCHIVE_CHUNK_SIZE = 8_000_000


def to_bronze(messages: DataFrame) -> DataFrame:
    """Convert messages to bronze rows with the decoded payload, lineage columns and broker date."""
    broker_date = utc_date("broker_time")
    return messages.select(
        col("topic").alias("kafka_topic"),
        col("msg_partition").alias("kafka_partition"),
        col("msg_offset").alias("kafka_offset"),
        col("broker_time").alias("kafka_timestamp"),
        documents.decode_payload(col("payload")).alias("json_data"),
        current_timestamp().alias("processing_timestamp"),
        year(broker_date).alias("year"),
        month(broker_date).alias("month"),
        dayofmonth(broker_date).alias("day"),
    )


def to_messages(bronze: DataFrame) -> DataFrame:
    """Convert bronze rows back to their source messages, without the message key."""
    return bronze.select(
        col("kafka_offset").alias("msg_offset"),
        col("kafka_topic").alias("topic"),
        col("kafka_partition").alias("msg_partition"),
        col("kafka_timestamp").alias("broker_time"),
        col("json_data").cast("binary").alias("payload"),
    )


def to_archive(bronze: DataFrame, chunk_size: int = ARCHIVE_CHUNK_SIZE) -> DataFrame:
    """Convert bronze rows to archive records, storing overflow payload chunks in `continued`."""
    payload = col("json_data")
    length = F.length("json_data")
    chunk_starts = sequence(lit(chunk_size + 1), length, lit(chunk_size))
    overflow_chunks = transform(
        chunk_starts, lambda start: payload.substr(start, lit(chunk_size))
    )
    return bronze.withColumn(
        "continued", when(length > chunk_size, overflow_chunks)
    ).select(
        *MESSAGE_LINEAGE_COLUMNS,
        utc_date("kafka_timestamp").cast("string").alias("date_str"),
        payload.substr(1, chunk_size).alias("json_data"),
        "continued",
    )


def from_archive(records: DataFrame) -> DataFrame:
    """Reassemble the chunked payloads of archive records."""
    full_payload = concat("json_data", concat_ws("", "continued"))
    return records.withColumn("json_data", full_payload).drop("continued")


def filter_by_topics(bronze: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Filter bronze rows to the given topics."""
    return bronze.filter(col("kafka_topic").isin(*topics))


def to_parsed_bronze(messages: DataFrame, topic: str) -> DataFrame:
    """Parse one topic's responses into a typed `data` column and add the ingestion date."""
    schema = schemas.build_response_schema(topic)
    parsed_json = documents.parse_json(
        col("json_data"), as_type=documents.intermediate_type(schema)
    )
    return (
        filter_by_topics(to_bronze(messages), [topic])
        .withColumn("outline", parsed_json)
        .select(
            *MESSAGE_LINEAGE_COLUMNS,
            documents.decode(col("outline"), schema).alias("data"),
            col("processing_timestamp").alias("ingestion_time"),
            utc_date("processing_timestamp").cast("string").alias("date_str"),
        )
    )


def extract_items_array(element_type: str = "variant") -> Column:
    """Extract a bronze row's top-level `items` array, or null if absent or the JSON is invalid."""
    return documents.parse_json(col("json_data"), ".items", f"array<{element_type}>")


def explode_items(bronze: DataFrame, schema: dict) -> DataFrame:
    """Explode responses into one row per untyped `item`, with its lineage and array position."""
    items = extract_items_array(documents.intermediate_type(schema))
    return bronze.select(
        *MESSAGE_LINEAGE_COLUMNS, posexplode(items).alias("item_pos", "item")
    )


def parse_items(bronze: DataFrame, schema: dict) -> DataFrame:
    """Parse each item into a row matching `schema`. Fields with the wrong JSON type become null."""
    fields = documents.decode_fields(col("item"), schema)
    return explode_items(bronze, schema).select(
        *MESSAGE_LINEAGE_COLUMNS, "item_pos", *fields
    )


def wrap_items(
    items: DataFrame, schema: dict, topic: str, source: str, endpoint: str
) -> DataFrame:
    """Wrap each item in a message envelope keyed by its ID, dropping items without one.

    Lineage columns are retained so that the messages can be published in delivery order.
    """
    id_column, _ = schema["@id"]
    envelope = struct(
        format_instant("kafka_timestamp").alias("extraction_timestamp"),
        lit(source).alias("source"),
        lit(endpoint).alias("api_endpoint"),
        documents.encode(struct(*(name for name, _ in schema.values())), schema).alias(
            "data"
        ),
    )
    return items.filter(uri_id(id_column).isNotNull()).select(
        lit(topic).alias("topic"),
        uri_id(id_column).cast("binary").alias("msg_key"),
        to_json(envelope, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("payload"),
        *schemas.DELIVERY_ORDER,
    )


def unwrap_items(messages: DataFrame, schema: dict) -> DataFrame:
    """Parse enveloped messages into a string key, the envelope fields and the item as `data`."""
    envelope_schema = schemas.build_envelope_schema(schema)
    payload = col("payload").cast("string")
    parsed_json = documents.parse_json(
        payload, as_type=documents.intermediate_type(envelope_schema)
    )
    return messages.withColumn("outline", parsed_json).select(
        col("msg_key").cast("string"),
        "msg_partition",
        "msg_offset",
        *documents.decode_fields(col("outline"), envelope_schema),
    )
