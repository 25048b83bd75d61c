"""Gold job: build the star schema from silver, register it and summarize its contents."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from gaugeflow.functions.numbers import total
from gaugeflow.functions.times import DateRange
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import dimensions, facts, statistics, summaries
from gaugeflow.operators.entities import READINGS, STATIONS
from gaugeflow.operators.views import VIEWS, View
from gaugeflow.plans.runs import Flow
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.session import run_concurrently, fits_broadcast

# For each registered table or view, the column that sums to the high-risk reading count.
HIGH_RISK_COLUMNS = {
    "dim_time": None,
    "dim_stations": None,
    "fact_water_levels": "is_high_risk",
    "fact_daily_summary": "high_risk_readings",
    "fact_flood_events": "reading_count",
    "dashboard_summary": "risk_events",
    "v_station_performance": "high_risk_events",
    "v_daily_trends": "high_risk_readings",
    "v_regional_analysis": "total_high_risk_events",
}


def build_gold(lake: Lakehouse) -> Flow:
    """Rebuild the dimensions, fact tables and dashboard summary from the silver tables.

    Safe to rerun after any failure. Readings retained only in gold are rescored.
    """
    write_star_schema(
        lake,
        load_readings_to_score(lake),
        build_station_dimension_from_silver(lake),
        in_slices=True,
    )
    sources = [lake.silver(entity).read() for entity in (READINGS, STATIONS)]
    return Flow.count(sources, [table.read() for table in lake.star_tables])


def load_readings_to_score(
    lake: Lakehouse, dates: DateRange | None = None
) -> DataFrame:
    """Load silver readings plus older ones from the fact table, which has longer retention."""
    silver_table = lake.silver(READINGS)
    fact = lake.fact_water_levels
    cutoff = lake.expired_before("silver")
    readings = silver_table.read_dates(dates).select(*READING_COLUMNS)
    if cutoff is None:
        return readings
    fact.recover()
    retained = (
        fact.read_dates(dates)
        .filter(fact.is_before(cutoff))
        .withColumnRenamed("station_key", "station_id")
        .join(
            readings.filter(silver_table.is_before(cutoff)),
            list(READINGS.key),
            "left_anti",
        )
    )
    return readings.union(retained.select(*READING_COLUMNS))


def build_station_dimension_from_silver(lake: Lakehouse) -> DataFrame:
    """Build the station dimension from the current silver data."""
    return dimensions.build_station_dimension(
        lake.silver(STATIONS).read(), lake.catchment_regions.read()
    )


def write_star_schema(
    lake: Lakehouse,
    readings: DataFrame,
    dim_stations: DataFrame,
    in_slices: bool = False,
) -> None:
    """Overwrite the star schema tables, building each from its persisted upstream tables.

    Set `in_slices` when each file of the readings holds a single time slice. If the stations can
    be broadcast, the fact table then inherits that layout without a shuffle.
    """
    fact = lake.fact_water_levels
    stations, _ = run_concurrently(
        lake.spark,
        lambda: lake.dim_stations.overwrite(dim_stations),
        lambda: lake.dim_time.overwrite(
            dimensions.build_date_dimension_from_readings(readings)
        ),
    )
    if lake.expired_before("silver") is None:
        preserve_slices = in_slices and fits_broadcast(
            stations.select(*facts.SCALE_COLUMNS)
        )
        layout = (
            fact.sorted_layout
            if preserve_slices and not fits_broadcast(readings)
            else None
        )
        fact.overwrite(facts.build_water_level_fact(readings, stations), layout)
    else:
        # The fact table holds the only copy of its older readings, so stage the new rows first.
        fact.rewrite([()], lambda _: facts.build_water_level_fact(readings, stations))
    levels = fact.read()

    def write_summaries() -> None:
        daily_summary = lake.fact_daily_summary.overwrite(
            facts.build_daily_summary(levels)
        )
        lake.dashboard_summary.overwrite(
            summaries.region_day_summary(daily_summary, stations)
        )

    run_concurrently(
        lake.spark,
        write_summaries,
        lambda: lake.fact_flood_events.overwrite(
            facts.detect_flood_events(levels, stations)
        ),
    )


def write_output_tables(lake: Lakehouse) -> None:
    """Overwrite and register the current risk, monthly risk, station summary and forecast tables."""
    star = lake.star()
    current_risk = facts.risk_assessments(
        star["fact_water_levels"], star["dim_stations"]
    )
    outputs = (
        (lake.risk_assessments, current_risk),
        (lake.risk_metrics, summaries.risk_metrics(star)),
        (lake.station_summaries, summaries.station_summaries(star)),
        (
            lake.flood_predictions,
            statistics.project_hourly_levels(lake.silver(READINGS).read()),
        ),
    )
    run_concurrently(
        lake.spark, *(partial(table.overwrite, df) for table, df in outputs)
    )
    for table, _ in outputs:
        lake.catalog.register_table(table)


def register_gold(lake: Lakehouse) -> None:
    """Register the star schema tables and their views in the catalog."""
    for table in lake.star_tables:
        lake.catalog.register_table(table)
    for view in VIEWS:
        register_view(lake, view)


def register_view(lake: Lakehouse, view: View) -> DataFrame:
    """Register a view and any of its source tables missing from the catalog; return the view."""
    for table in lake.star_tables:
        if table.name in view.tables and not lake.catalog.has(table.name):
            lake.catalog.register_table(table)
    qualified_names = {name: lake.catalog.qualified(name) for name in view.tables}
    return lake.catalog.register_view(view.name, view.query.format(**qualified_names))


def build_inventory(lake: Lakehouse) -> DataFrame:
    """Return each registered gold object's row count and high-risk total. The totals must match."""
    view_names = {view.name for view in VIEWS}

    def summarize_object(name: str, column: str | None) -> DataFrame:
        high_risk_total = total(column) if column else lit(None).cast("bigint")
        return lake.catalog.read(name).agg(
            lit(name).alias("object_name"),
            lit("VIEW" if name in view_names else "TABLE").alias("object_kind"),
            count("*").alias("row_count"),
            high_risk_total.alias("high_risk_total"),
        )

    return reduce(
        DataFrame.union,
        (summarize_object(*entry) for entry in HIGH_RISK_COLUMNS.items()),
    )
