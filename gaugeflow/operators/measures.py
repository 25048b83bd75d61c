"""Per-measure time series, for stations that record several measures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, posexplode, struct

from gaugeflow.functions.text import uri_id
from gaugeflow.functions.times import month_columns
from gaugeflow.operators import rules
from gaugeflow.operators.entities import Entity
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.series import earliest_per_key, latest_per_key, with_lag_lead

SERIES_KEY = ("station_id", "measure_id")
UNKNOWN_MEASURE = "UNKNOWN"


def measure_series(entity: Entity, items: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the latest valid level per station, measure and timestamp, and its per-series change.

    `is_declared` indicates whether the station lists the measure; if so, its period and unit come
    from the first matching entry. Readings without a measure are assigned to the `UNKNOWN` series.
    """
    measure_id = coalesce(uri_id("measure_uri"), lit(UNKNOWN_MEASURE))
    valid = rules.filter_valid_rows(entity.clean(items), entity.fields).withColumn(
        "measure_id", measure_id
    )
    latest = latest_per_key(valid, [*entity.key, "measure_id"], entity.version).select(
        struct(*SERIES_KEY).alias("series"), "reading_datetime", "water_level"
    )
    with_previous = with_lag_lead(
        latest, "series", "reading_datetime", {"before": ("water_level", -1)}
    )
    changes = with_previous.selectExpr(
        "series.*",
        "reading_datetime",
        "water_level",
        "water_level - before AS level_change",
    )
    enriched = lookup_join(
        changes,
        _get_declared_measures(stations),
        SERIES_KEY,
        ["reading_datetime"],
        how="left",
    )
    return enriched.fillna({"is_declared": False}).withColumns(
        month_columns("reading_datetime")
    )


def _get_declared_measures(stations: DataFrame) -> DataFrame:
    exploded = stations.select(
        "station_id", posexplode("measure_list").alias("place", "measure")
    )
    measures = exploded.withColumn("measure_id", uri_id("measure.measure_uri"))
    return earliest_per_key(measures, SERIES_KEY, ["place"]).select(
        *SERIES_KEY,
        lit(True).alias("is_declared"),
        "measure.period_seconds",
        "measure.unit_name"
    )
