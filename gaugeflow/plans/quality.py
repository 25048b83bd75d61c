"""Data quality job: run a layer's checks and log the results, or quarantine failing rows."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when, xxhash64

from gaugeflow.config import Quality
from gaugeflow.functions.times import DateRange
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import checks, payloads, rules
from gaugeflow.operators.entities import READINGS, STATIONS

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")

# Maximum number of failed checks listed in an exception or log message.
MAX_REPORTED_FAILURES = 20


class QualityCheckError(RuntimeError):
    """Raised when quality checks fail and `fail_on_error` is set."""


def check_layer(
    lake: Lakehouse,
    layer: str,
    config: Quality = Quality(),
    as_of: datetime | None = None,
    dates: DateRange | None = None,
) -> DataFrame:
    """Run a layer's quality checks, optionally for a date range; record and return the results."""
    if layer == "bronze":
        messages = payloads.to_messages(lake.read_bronze(dates=dates))
        report = checks.bronze_checks(
            messages, as_of or datetime.now(UTC), config.bronze
        )
        if dates is not None:
            report = checks.with_missing_topic_checks(report)
    elif layer == "silver":
        report = checks.cleaning_checks(
            READINGS.clean(lake.items(READINGS).read()),
            lake.silver(READINGS).read_dates(dates),
            lake.silver(STATIONS).read(),
            config.silver,
            lake.ruled(READINGS).bounds("water_level"),
        )
    elif layer == "gold":
        report = checks.gold_checks(lake.star(dates), config.gold)
    else:
        raise ValueError(f"the layer must be one of {', '.join(LAYERS)}, not {layer!r}")
    return record(lake, layer, report, config.fail_on_error)


def record(
    lake: Lakehouse, layer: str, report: DataFrame, fail_on_error: bool = False
) -> DataFrame:
    """Append a report to the quality log before reporting failures; return the persisted rows."""
    audit_columns = {"layer": lit(layer), "check_timestamp": current_timestamp()}
    entries = report.withColumns(audit_columns).withColumns(
        {
            "check_id": xxhash64("table_name", "check_name", *audit_columns),
            "check_status": col("status"),
            "null_count": when(
                col("check_name").startswith("null"), col("error_count")
            ),
        }
    )
    results = lake.quality_log.add(entries).withColumnRenamed("check_status", "status")
    failed = results.filter("status = 'FAIL'")
    if failures := failed.take(MAX_REPORTED_FAILURES + 1):
        check_names = ", ".join(
            f"{row.table_name}.{row.check_name}"
            for row in failures[:MAX_REPORTED_FAILURES]
        )
        if len(failures) > MAX_REPORTED_FAILURES:
            check_names += f" and {failed.count() - MAX_REPORTED_FAILURES} more"
        if fail_on_error:
            raise QualityCheckError(f"{layer} checks failed: {check_names}")
        log.warning("%s checks failed: %s", layer, check_names)
    return results


def quarantine(lake: Lakehouse, name: str, df: DataFrame, rule: Column) -> DataFrame:
    """Append rows that do not pass `rule` to the named quarantine table; return the valid rows."""
    passed, failed = rules.split(df, rule)
    lake.custom_quarantine(name).append(failed)
    return passed
