"""Registry of named charts, lookups and reports that run against an existing lakehouse."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from gaugeflow.functions.times import DAY, DateRange
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import (
    completeness,
    dashboards,
    facts,
    faults,
    features,
    history,
    hotspots,
    lookups,
    monitoring,
    polygons,
    statistics,
    validation,
    warning_periods,
)
from gaugeflow.operators.entities import (
    ENTITIES,
    FLOOD_AREAS,
    READINGS,
    STATIONS,
    WARNINGS,
    Entity,
)
from gaugeflow.operators.star import StarSchema
from gaugeflow.operators.travel_times import travel_times
from gaugeflow.plans import extraction, maintenance
from gaugeflow.streaming import bronze


@dataclass(frozen=True)
class ReportScope:
    """The lakehouse, reference time and filters for a report.

    `as_of` is used as the current time. `dates` prunes partitions of the bronze, readings, fact and
    quarantine tables. The other filters apply to the lookups and charts that support them.
    """

    lake: Lakehouse
    as_of: datetime
    dates: DateRange | None = None
    station_id: str | None = None
    station_type: str | None = None
    regions: Sequence[str] | None = None
    risk_categories: Sequence[str] | None = None

    def bronze(self) -> DataFrame:
        """Read the raw messages for all topics."""
        return self.lake.read_bronze(dates=self.dates)

    def items(self, entity: Entity) -> DataFrame:
        """Parse an entity's records from bronze."""
        return entity.items(self.lake.read_bronze(entity.topics, self.dates))

    def silver(self, entity: Entity) -> DataFrame:
        """Read an entity's silver table."""
        return self.lake.silver(entity).read_dates(self.dates)

    def star(self) -> StarSchema:
        """Return the star schema."""
        return self.lake.star(self.dates)


Report = Callable[[ReportScope], DataFrame]
Operator = Callable[..., DataFrame]


def _make_bronze_report(operator: Operator) -> Report:
    return lambda scope: operator(scope.bronze())


def _make_items_report(operator: Operator, entity: Entity) -> Report:
    return lambda scope: operator(scope.items(entity))


def _make_silver_report(operator: Operator, *entities: Entity) -> Report:
    return lambda scope: operator(*map(scope.silver, entities))


def _make_star_report(operator: Operator) -> Report:
    return lambda scope: operator(scope.star())


def _make_yearly_report(operator: Operator) -> Report:
    return lambda scope: operator(scope.star(), scope.as_of.year)


def _make_warning_comparison_report(operator: Operator, *fact_names: str) -> Report:
    def run_report(scope: ReportScope) -> DataFrame:
        periods = warning_periods.warning_periods(
            scope.silver(WARNINGS), scope.silver(FLOOD_AREAS)
        )
        return operator(
            *(scope.star()[name] for name in (*fact_names, "dim_stations")), periods
        )

    return run_report


def _filtered_trends(scope: ReportScope) -> DataFrame:
    station_types = [scope.station_type] if scope.station_type else None
    return dashboards.filtered_trends(
        scope.star(), scope.dates, scope.regions, station_types, scope.risk_categories
    )


def _readings(scope: ReportScope) -> DataFrame:
    dates = scope.dates or (scope.as_of.date(), scope.as_of.date())
    readings = scope.lake.silver(READINGS).read_dates(dates)
    return lookups.readings_in_range(readings, *dates, scope.station_id)


def _stations(scope: ReportScope) -> DataFrame:
    return lookups.stations_by_type(scope.silver(STATIONS), scope.station_type)


def _make_snapshot_report(entity: Entity) -> Report:
    return lambda scope: lookups.get_snapshot_as_of(
        entity, scope.items(entity), scope.as_of
    )


def _active_warnings(scope: ReportScope) -> DataFrame:
    return lookups.get_active_warnings(scope.items(WARNINGS), scope.as_of)


def _flood_area_status(scope: ReportScope) -> DataFrame:
    areas = scope.silver(FLOOD_AREAS)
    levels = scope.star()["fact_water_levels"]
    area_stations = polygons.stations_in_areas(scope.silver(STATIONS), areas)
    return warning_periods.area_status(
        areas, area_stations, levels, _active_warnings(scope), scope.as_of
    )


def _level_warning_correlation(scope: ReportScope) -> DataFrame:
    labelled_df = _make_warning_comparison_report(
        warning_periods.label_readings, "fact_water_levels"
    )(scope)
    return warning_periods.level_warning_correlation(labelled_df)


def _hotspots(scope: ReportScope) -> DataFrame:
    return hotspots.find_hotspots(
        scope.star()["fact_water_levels"], scope.star()["dim_stations"]
    )


def _completeness(scope: ReportScope) -> DataFrame:
    end_date = (
        min(scope.as_of.date(), scope.dates[1] + DAY)
        if scope.dates
        else scope.as_of.date()
    )
    return completeness.daily_completeness(
        scope.silver(READINGS), scope.silver(STATIONS), end_date
    )


def _summary_differences(scope: ReportScope) -> DataFrame:
    recomputed_df = facts.build_daily_summary(scope.star()["fact_water_levels"])
    return validation.find_summary_mismatches(
        scope.star()["fact_daily_summary"], recomputed_df
    )


def _quarantine_summary(scope: ReportScope) -> DataFrame:
    tables = map(scope.lake.quarantine, ENTITIES)
    return validation.count_violations(
        {table.name: table.read_dates(scope.dates) for table in tables}
    )


def _recent_checks(scope: ReportScope) -> DataFrame:
    return monitoring.recent_check_results(
        scope.lake.quality_log.read(), scope.as_of.date()
    )


def _freshness(scope: ReportScope) -> DataFrame:
    return monitoring.station_freshness(
        scope.silver(READINGS), scope.silver(STATIONS), scope.as_of
    )


def _delivery_delays(scope: ReportScope) -> DataFrame:
    return monitoring.delivery_delays(READINGS.clean(scope.items(READINGS)))


def _volume(scope: ReportScope) -> DataFrame:
    return monitoring.volume_by_period(scope.bronze(), scope.silver(READINGS))


def _load_activity(scope: ReportScope) -> DataFrame:
    load_times = {
        "bronze": scope.bronze().select("processing_timestamp"),
        "stations": scope.silver(STATIONS).select("processed_at"),
        "fact_water_levels": scope.star()["fact_water_levels"].select("loaded_at"),
    }
    return monitoring.load_activity(load_times, scope.as_of.date())


REPORTS: dict[str, Report] = {
    # Dashboards.
    "total_stations": _make_star_report(dashboards.total_stations),
    "top_stations": _make_star_report(dashboards.top_stations),
    "top_risk_stations": _make_star_report(dashboards.top_risk_stations),
    "station_map": _make_star_report(dashboards.station_map),
    "station_grid": _make_star_report(dashboards.station_grid),
    "regional_ranking": _make_star_report(dashboards.regional_ranking),
    "risk_by_region": _make_star_report(dashboards.risk_by_region),
    "risk_heatmap": _make_star_report(dashboards.risk_heatmap),
    "regional_daily_trends": _make_yearly_report(dashboards.regional_daily_trends),
    "daily_level_trend": _make_yearly_report(dashboards.daily_level_trend),
    "filtered_trends": _filtered_trends,
    "flood_event_stats": _make_star_report(dashboards.flood_event_stats),
    "event_duration_histogram": _make_star_report(dashboards.event_duration_histogram),
    "event_severity_counts": _make_star_report(dashboards.event_severity_counts),
    # Lookups and time travel.
    "stations": _stations,
    "readings": _readings,
    "latest_readings": _make_silver_report(lookups.latest_readings, READINGS),
    "enriched_readings": _make_silver_report(
        lookups.enrich_readings, READINGS, STATIONS
    ),
    "active_warnings": _active_warnings,
    "stations_as_of": _make_snapshot_report(STATIONS),
    "readings_as_of": _make_snapshot_report(READINGS),
    "station_history": _make_items_report(history.station_history, STATIONS),
    "reading_revisions": _make_items_report(history.reading_revisions, READINGS),
    # Rivers and warnings.
    "hourly_levels": _make_silver_report(features.hourly_levels, READINGS),
    "trailing_features": _make_silver_report(features.trailing_features, READINGS),
    "level_percentiles": _make_silver_report(statistics.level_percentiles, READINGS),
    "warning_lifecycles": _make_items_report(history.warning_lifecycles, WARNINGS),
    "warning_coverage": _make_warning_comparison_report(
        warning_periods.event_coverage, "fact_flood_events"
    ),
    "false_alarms": _make_warning_comparison_report(
        warning_periods.false_alarms, "fact_water_levels", "fact_flood_events"
    ),
    "level_warning_correlation": _level_warning_correlation,
    "stations_in_flood_areas": _make_silver_report(
        polygons.stations_in_areas, STATIONS, FLOOD_AREAS
    ),
    "flood_area_status": _flood_area_status,
    "hotspots": _hotspots,
    "travel_times": _make_silver_report(travel_times, READINGS, STATIONS),
    # Data quality.
    "level_anomalies": _make_silver_report(faults.level_anomalies, READINGS),
    "level_spikes": _make_silver_report(faults.level_spikes, READINGS),
    "stuck_sensors": _make_silver_report(faults.stuck_sensors, READINGS),
    "reading_gaps": _make_silver_report(completeness.reading_gaps, READINGS, STATIONS),
    "daily_completeness": _completeness,
    "duplicate_stations": _make_items_report(validation.duplicate_stations, STATIONS),
    "orphans": _make_silver_report(
        validation.orphan_references, READINGS, STATIONS, WARNINGS, FLOOD_AREAS
    ),
    "summary_differences": _summary_differences,
    "quarantine_summary": _quarantine_summary,
    "warning_verdicts": _make_bronze_report(validation.warning_verdicts),
    "schema_drift": _make_bronze_report(validation.schema_drift),
    "recent_checks": _recent_checks,
    "pass_rates": lambda scope: monitoring.pass_rates(scope.lake.quality_log.read()),
    # Operations.
    "station_freshness": _freshness,
    "station_coverage": _make_silver_report(
        monitoring.daily_station_coverage, READINGS
    ),
    "delivery_delays": _delivery_delays,
    "volume": _volume,
    "payload_item_counts": _make_bronze_report(monitoring.payload_item_counts),
    "load_activity": _load_activity,
    "storage": lambda scope: maintenance.storage_report(scope.lake),
    "feed_health": lambda scope: monitoring.feed_health(scope.lake.fetch_log.read()),
    "ingest_progress": lambda scope: bronze.summarize_progress(
        scope.lake.ingest_progress.read()
    ),
    "dead_letters": lambda scope: bronze.read_dead_letters(scope.lake),
    "publish_rates": lambda scope: extraction.publish_rates(
        scope.lake.publish_log.read()
    ),
    "layer_runs": lambda scope: scope.lake.layer_runs.read().orderBy("started_at"),
    "job_history": lambda scope: monitoring.job_history(scope.lake.job_runs.read()),
}
