"""Analytical views over the star schema.

Views are defined in SQL because the catalog stores them as text. The same queries run directly on
DataFrames, so dashboards get the same results whether or not the tables have been persisted.
"""

from dataclasses import dataclass
from string import Formatter


@dataclass(frozen=True)
class View:
    """A named SQL query whose `{placeholders}` refer to star schema tables."""

    name: str
    query: str

    @property
    def tables(self) -> list[str]:
        """The names of the tables that the view reads."""
        return sorted({name for _, name, _, _ in Formatter().parse(self.query) if name})


# Daily rows are aggregated per station before the join, then grouped by the four station
# attributes. At both steps, total variance is the sum of within-group and between-group variance.
STATION_PERFORMANCE = View(
    "v_station_performance",
    """
    SELECT
        station_name, river_name, region, flood_risk_category,
        sum(readings) AS total_readings,
        sum(readings * mean) / sum(readings) AS avg_water_level,
        max(highest) AS max_water_level,
        CASE
            WHEN sum(readings) = 1 THEN NULL
            WHEN min(lowest) = max(highest) THEN 0
            WHEN count(*) = 1 THEN sqrt(sum(readings * variance) / (sum(readings) - 1))
            ELSE sqrt(
                (sum(readings * variance) + greatest(
                    0, sum(readings * mean * mean) - pow(sum(readings * mean), 2) / sum(readings)
                )) / (sum(readings) - 1)
            )
        END AS water_level_volatility,
        try_divide(sum(score_total), sum(scores)) AS avg_risk_score,
        sum(high_readings) AS high_risk_events
    FROM (
        SELECT
            station_key, sum(reading_count) AS readings, any_value(mean) AS mean,
            sum(
                (reading_count - 1) * pow(coalesce(stddev_water_level, 0), 2)
                + reading_count * pow(avg_water_level - mean, 2)
            ) / sum(reading_count) AS variance,
            min(min_water_level) AS lowest, max(max_water_level) AS highest,
            sum(reading_count * avg_risk_score) AS score_total,
            sum(reading_count) FILTER (WHERE avg_risk_score IS NOT NULL) AS scores,
            sum(high_risk_readings) AS high_readings
        FROM (
            SELECT
                *,
                sum(reading_count * avg_water_level) OVER (PARTITION BY station_key)
                    / sum(reading_count) OVER (PARTITION BY station_key) AS mean
            FROM {fact_daily_summary}
        )
        GROUP BY station_key
    )
    JOIN {dim_stations} USING (station_key)
    GROUP BY station_name, river_name, region, flood_risk_category
    """,
)

# `year` comes from the summary's partition column, so filtering on it enables partition pruning.
DAILY_TRENDS = View(
    "v_daily_trends",
    """
    SELECT
        station_key, full_date, summary.year, season, is_weekend, region,
        reading_count, avg_water_level, high_risk_readings
    FROM {fact_daily_summary} AS summary
    JOIN {dim_time} USING (time_key)
    JOIN {dim_stations} USING (station_key)
    """,
)

# Both fact tables are pre-aggregated per station so that join fan-out cannot inflate the totals.
REGIONAL_ANALYSIS = View(
    "v_regional_analysis",
    """
    SELECT
        region,
        count(*) AS station_count,
        sum(level_total) / sum(readings) AS avg_water_level,
        max(highest) AS max_water_level,
        sum(high_readings) AS total_high_risk_events,
        coalesce(sum(episodes), 0) AS flood_event_count
    FROM (
        SELECT
            station_key, sum(reading_count) AS readings,
            sum(reading_count * avg_water_level) AS level_total,
            max(max_water_level) AS highest, sum(high_risk_readings) AS high_readings
        FROM {fact_daily_summary}
        GROUP BY station_key
    )
    JOIN {dim_stations} USING (station_key)
    LEFT JOIN (
        SELECT station_key, count(*) AS episodes FROM {fact_flood_events} GROUP BY station_key
    ) USING (station_key)
    GROUP BY region
    """,
)

VIEWS = (STATION_PERFORMANCE, DAILY_TRENDS, REGIONAL_ANALYSIS)
