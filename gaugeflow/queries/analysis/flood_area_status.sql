WITH gauges AS (
    SELECT station_key AS station_id, is_high_risk
    FROM {{scored_readings}}
    WHERE reading_datetime BETWEEN TIMESTAMP '2025-12-28' AND TIMESTAMP '2025-12-29'
    QUALIFY reading_datetime = max(reading_datetime) OVER (PARTITION BY station_key)
),
measured AS (
    SELECT area_id, count(*) AS reporting, count(*) FILTER (is_high_risk = 1) AS high
    FROM {{stations_in_flood_areas}}
    JOIN gauges USING (station_id)
    GROUP BY area_id
),
warned AS (
    -- The three severities happen to be in alphabetical order, with the worst last.
    SELECT area_id, count(*) AS warnings, max(severity) AS worst_severity
    FROM {{active_warnings}}
    GROUP BY area_id
)
SELECT
    area_id, county, river_name,
    coalesce(reporting, 0) AS stations_reporting,
    coalesce(high, 0) AS stations_high,
    coalesce(warnings, 0) AS active_warnings,
    worst_severity,
    stations_high > 0 AND warnings IS NULL AS is_unwarned
FROM {{silver_flood_areas}}
LEFT JOIN measured USING (area_id)
LEFT JOIN warned USING (area_id)
