"""Settings for the jobs, with their defaults. A TOML file has one section for each class here."""

import tomllib
from dataclasses import dataclass, field, fields, is_dataclass
from pathlib import Path
from typing import get_args

from gaugeflow import schemas


@dataclass(frozen=True)
class Storage:
    """Where the lakehouse lives and what SQL calls it.

    One revised reading rewrites `slice_hours` of the tables of readings, so the busier the network,
    the fewer they should be. They are fixed when the lakehouse is created.
    """

    root: str = "lakehouse"
    database: str = "gaugeflow"
    gold_format: str = "parquet"
    slice_hours: int = 96


@dataclass(frozen=True)
class Feed:
    """An endpoint that is polled every so many minutes, counted from midnight, for a topic.

    An endpoint with `{station}` is polled for every known station. In the query, `{end}` stands for
    the date on which the poll is due and `{start}` for the date `days` before it.
    """

    endpoint: str
    topic: str
    every_minutes: int
    query: str = ""
    days: int = 7


FEEDS = (
    Feed("id/floods", schemas.WARNINGS_TOPIC, 15, "_limit=1000"),
    Feed("data/readings", schemas.LIVE_READINGS_TOPIC, 60, "latest=True&_limit=2000"),
    Feed("id/stations", schemas.STATIONS_TOPIC, 360, "_limit=5000&_view=full"),
    Feed("id/floodAreas", schemas.AREAS_TOPIC, 1440),
    Feed(
        "id/stations/{station}/readings",
        schemas.HISTORICAL_READINGS_TOPIC,
        1440,
        "startdate={start}&enddate={end}&_sorted=True",
    ),
)


@dataclass(frozen=True)
class Service:
    """How to call the monitoring service. The request rate is shared by all `connections`.

    `retries` applies both to a call that fails and to a response that the broker refuses.
    """

    base_url: str = ""
    requests_per_minute: float = 60.0
    timeout_seconds: float = 30.0
    retries: int = 3
    connections: int = 4
    history_days: int = 30
    feeds: tuple[Feed, ...] = FEEDS


@dataclass(frozen=True)
class Streaming:
    """Where messages come from and how fast streams take them.

    `broker` is `kafka://host:port` or a folder. With `until_caught_up` a stream stops once it has
    processed what was there when it started. A windowed stream keeps one small row per window for
    ever. With `lateness_days` it forgets those that lie so far behind its newest row and drops rows
    for them, so set that only for feeds that are never dated in the future.
    """

    broker: str = ""
    topics: tuple[str, ...] = schemas.TOPICS
    trigger_seconds: int = 30
    batch_limit: int | None = 500
    lateness_days: int | None = None
    until_caught_up: bool = False


@dataclass(frozen=True)
class Alerts:
    """When calls count as failing, and when a topic's silence is an incident. Hours are UTC."""

    max_failure_percentage: float = 5.0
    max_silence_minutes: float = 30.0
    business_days: tuple[str, ...] = ("Mon", "Tue", "Wed", "Thu", "Fri")
    business_hours: tuple[float, float] = (9.0, 17.0)


@dataclass(frozen=True)
class BronzeLimits:
    """What the bronze checks tolerate."""

    max_null_percentage: float = 10.0
    max_duplicate_percentage: float = 1.0
    min_records_per_hour: int = 100
    volume_hours: int = 168
    max_age_minutes: float = 30.0


@dataclass(frozen=True)
class SilverLimits:
    """What the silver checks tolerate."""

    max_null_percentage: float = 2.0
    max_duplicate_percentage: float = 0.1
    min_records_per_day: int = 1000


@dataclass(frozen=True)
class GoldLimits:
    """What the gold checks tolerate."""

    max_null_percentage: float = 0.0
    aggregation_tolerance: float = 0.01
    risk_score_range: tuple[float, float] = (0.0, 100.0)
    station_count_range: tuple[int, int] = (100, 10000)


@dataclass(frozen=True)
class Quality:
    """The limits of each layer, and whether a failed check stops the job."""

    bronze: BronzeLimits = BronzeLimits()
    silver: SilverLimits = SilverLimits()
    gold: GoldLimits = GoldLimits()
    fail_on_error: bool = False


@dataclass(frozen=True)
class Config:
    """All settings.

    `spark`, `kafka` and `jdbc` are passed on as they are: Spark properties, options of the Kafka
    connector and connection properties, each under its full, quoted name. `rules` changes what
    counts as valid, by table and field; see `gaugeflow.operators.rules.with_settings`.
    """

    storage: Storage = Storage()
    service: Service = Service()
    streaming: Streaming = Streaming()
    alerts: Alerts = Alerts()
    quality: Quality = Quality()
    rules: dict = field(default_factory=dict)
    spark: dict = field(default_factory=dict, repr=False)
    kafka: dict = field(default_factory=dict, repr=False)
    jdbc: dict = field(default_factory=dict, repr=False)


def load_config(path: str) -> Config:
    """Read settings from a TOML file. An unknown setting is an error, so typos do not pass."""
    return _parse_section(Config, tomllib.loads(Path(path).read_text(encoding="utf-8")))


def _parse_section(kind: type, values: dict):
    declared = {each.name: each.type for each in fields(kind)}
    if unknown := sorted(values.keys() - declared.keys()):
        raise ValueError(f"unknown {kind.__name__} settings: {', '.join(unknown)}")

    def convert(name: str, value):
        if is_dataclass(declared[name]):
            return _parse_section(declared[name], value)
        if not isinstance(value, list):
            return value
        element = get_args(declared[name])[0]
        return tuple(
            _parse_section(element, each) if is_dataclass(element) else each
            for each in value
        )

    return kind(**{name: convert(name, value) for name, value in values.items()})
