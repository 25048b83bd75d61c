"""Builders for small test inputs. All stations, readings and messages are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeflow import schemas
from gaugeflow.session import create_small_dataframe

START = datetime(2025, 1, 1, tzinfo=UTC)
READINGS_DDL = "station_id string, reading_datetime timestamp, water_level double"

_offset_counter = count()


def at(**offset) -> datetime:
    """Return the timestamp at the given offset from the start of 2025."""
    return START + timedelta(**offset)


def format_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in the source API's ISO 8601 format."""
    return f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing columns default to null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return create_small_dataframe(spark, records, schema)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_delivered_item(
    delivered: datetime = START, topic: str = "water-levels", **fields
) -> dict:
    """Build an item with Kafka lineage. Offsets increase with each call to break timestamp ties."""
    lineage = {
        "kafka_partition": 0,
        "kafka_offset": next(_offset_counter),
        "item_pos": 0,
    }
    return {"kafka_timestamp": delivered, "kafka_topic": topic, **lineage, **fields}


def make_reading_item(
    station: str, event_time: datetime, level: float | None, **fields
) -> dict:
    """Build a reading item with Kafka lineage."""
    values = {
        "station_uri": f"id/{station}",
        "date_time": format_timestamp(event_time),
        "level_value": level,
    }
    return make_delivered_item(**{**values, **fields})


def make_station_item(
    station: str, scale: tuple | None = (0.0, 1.0, 3.0), **fields
) -> dict:
    """Build a station item with Kafka lineage. `scale` is (typical low, typical high, record high)."""
    stage_scale = scale and dict(
        zip(("typical_low", "typical_high", "max_on_record"), scale)
    )
    values = {
        "station_uri": f"id/{station}",
        "lat": 50.0,
        "lon": 1.0,
        "stage_scale": stage_scale,
    }
    return make_delivered_item(topic="stations", **{**values, **fields})


def make_message(topic: str, payload, sent: datetime = START) -> dict:
    """Build a broker message. A list payload is serialized as the items of an API response."""
    if isinstance(payload, list):
        payload = json.dumps({"items": payload})
    return {
        "msg_offset": next(_offset_counter),
        "topic": topic,
        "msg_partition": 0,
        "broker_time": sent,
        "payload": payload.encode() if isinstance(payload, str) else payload,
    }


def make_reading_message(
    *readings: tuple, sent: datetime = START, topic: str = "water-levels"
) -> dict:
    """Build a broker message from (station, event time, level) tuples."""
    items = [
        {
            "station": f"id/{station}",
            "dateTime": format_timestamp(event_time),
            "value": level,
        }
        for station, event_time, level in readings
    ]
    return make_message(topic, items, sent)


def make_station_message(
    station: str, high: float = 1.0, sent: datetime = START, **fields
) -> dict:
    """Build a broker message containing one station."""
    scale = {"typicalLow": 0, "typicalHigh": high, "maxOnRecord": 3}
    item = {
        "@id": f"id/{station}",
        "label": station,
        "lat": 50,
        "long": 1,
        "stageScale": scale,
    }
    return make_message("stations", [{**item, **fields}], sent)


def make_messages_df(spark: SparkSession, *messages: dict) -> DataFrame:
    """Create a DataFrame of broker messages."""
    return make_df(spark, schemas.MESSAGES, messages)


def random_series(
    seed: int, num_stations: int = 6, longest: int = 300
) -> dict[str, list[tuple]]:
    """Generate (event time, level) series per station, with bursts, flatlines and month-long gaps."""
    rng = random.Random(seed)
    gaps = [1, 7, 900, 900, 3600, 10799, 10800, 10801, 86400, 86401, 604800, 40 * 86400]
    series = {}
    for station_index in range(num_stations):
        event_time, level, rows = at(hours=20), 1.0, []
        for _ in range(station_index + 1 if station_index < 3 else longest):
            event_time += timedelta(
                seconds=rng.choices(gaps, range(len(gaps), 0, -1))[0]
            )
            level = rng.choice([level, round(rng.uniform(-1, 3), 3)])
            rows.append((event_time, level))
        series[f"S{station_index}"] = rows
    return series


def make_series_df(spark: SparkSession, series: dict[str, list[tuple]]) -> DataFrame:
    """Convert the output of `random_series` to a DataFrame of clean readings."""
    rows = [(station, *row) for station, readings in series.items() for row in readings]
    return make_df(spark, READINGS_DDL, rows)
