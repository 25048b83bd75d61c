"""Gold layer queries: dimension and fact tables, and the views registered over them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from gaugeflow.functions.times import start_of_day
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import dashboards, facts, summaries, views
from gaugeflow.plans import gold, layers
from gaugeflow.queries.feeds import MESSAGES_END_DATE, Feeds
from gaugeflow.session import run_concurrently
from gaugeflow.sources.tables import MONTH_PARTITION_COLUMNS


def messages_to_top_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on raw messages and return the top ten stations by high-risk readings."""
    lake = _build_all_layers(spark, folder)
    return dashboards.top_stations_from_performance(
        lake.catalog.read(views.STATION_PERFORMANCE.name)
    )


def layer_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on raw messages and return each layer's timing, row counts and throughput."""
    return _build_all_layers(spark, folder).layer_runs.read().drop("error")


def silver_to_gold(
    spark: SparkSession, folder: str, gold_format: str = "parquet"
) -> DataFrame:
    """Build and register gold from stored silver and return the size of every table and view."""
    lake = Lakehouse.scratch(spark, gold_format)
    Feeds(spark, folder).store_silver(lake)
    gold.build_gold(lake)
    gold.register_gold(lake)
    return gold.build_inventory(lake)


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write the date dimension covering all valid readings."""
    return _build_lakehouse_with_tables(spark, folder, "dim_time").dim_time.read()


def dim_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the station dimension with region, type, scale and flood risk category."""
    return _build_lakehouse_with_tables(
        spark, folder, "dim_stations"
    ).dim_stations.read()


def fact_water_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readings of known stations with their flags and risk score."""
    return _build_lakehouse_with_tables(
        spark, folder, "fact_water_levels"
    ).fact_water_levels.read()


def fact_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write level and risk aggregates per station and day."""
    return _build_lakehouse_with_tables(
        spark, folder, "fact_daily_summary"
    ).fact_daily_summary.read()


def fact_flood_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write each station's flood events with their duration, peak and severity."""
    return (
        _build_lakehouse_with_tables(spark, folder, "fact_flood_events")
        .fact_flood_events.read()
        .drop(*MONTH_PARTITION_COLUMNS)
    )


def risk_assessments(spark: SparkSession, folder: str) -> DataFrame:
    """Write each station's current level, risk score and trend direction."""
    star = Feeds(spark, folder).star()
    assessments = facts.risk_assessments(
        star["fact_water_levels"], star["dim_stations"]
    )
    return Lakehouse.scratch(spark).risk_assessments.overwrite(assessments)


def risk_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Write the frequency of high levels and the number of affected stations per region and month."""
    metrics = summaries.risk_metrics(Feeds(spark, folder).star())
    return Lakehouse.scratch(spark).risk_metrics.overwrite(metrics)


def station_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Write one summary row of dates, levels and flood events per reporting station."""
    lake = Feeds(spark, folder).gold_lakehouse()
    return lake.station_summaries.overwrite(summaries.station_summaries(lake.star()))


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write and register the mean level, peak level and high-risk reading count per region and day."""
    star = Feeds(spark, folder).star()
    lake = Lakehouse.scratch(spark)
    summary = summaries.region_day_summary(
        star["fact_daily_summary"], star["dim_stations"]
    )
    lake.dashboard_summary.overwrite(summary)
    return lake.catalog.register_table(lake.dashboard_summary)


def v_station_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the view of levels, volatility and risk per named station."""
    view = views.STATION_PERFORMANCE
    return gold.register_view(
        _build_lakehouse_with_tables(spark, folder, *view.tables), view
    )


def v_daily_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the view of daily station rows with date attributes and region."""
    view = views.DAILY_TRENDS
    return gold.register_view(
        _build_lakehouse_with_tables(spark, folder, *view.tables), view
    )


def v_regional_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Register the regional view and return it sorted by high-risk reading count, descending."""
    regions = gold.register_view(
        Feeds(spark, folder).gold_lakehouse(), views.REGIONAL_ANALYSIS
    )
    return regions.orderBy(desc("total_high_risk_events"))


def _build_all_layers(spark: SparkSession, folder: str) -> Lakehouse:
    feeds = Feeds(spark, folder)
    lake = Lakehouse.scratch(spark)
    lake.catchment_regions.overwrite(feeds.read("catchment_regions"))
    layers.run_pipeline(
        lake, feeds.broker(), as_of=start_of_day(MESSAGES_END_DATE), full=True
    )
    return lake


def _build_lakehouse_with_tables(
    spark: SparkSession, folder: str, *table_names: str
) -> Lakehouse:
    """Create a scratch lakehouse containing only the named star schema tables."""
    star = Feeds(spark, folder).star()
    lake = Lakehouse.scratch(spark)
    tables = [table for table in lake.star_tables if table.name in table_names]
    run_concurrently(
        spark, *(partial(table.overwrite, star[table.name]) for table in tables)
    )
    return lake
