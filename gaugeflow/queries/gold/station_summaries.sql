WITH record AS (
    SELECT
        station_key,
        min(reading_datetime)::DATE AS first_date,
        max(reading_datetime)::DATE AS last_date,
        count(DISTINCT time_key) AS days_reported,
        count(*) AS reading_count,
        min(water_level) AS min_level,
        avg(water_level) AS avg_level,
        max(water_level) AS max_level,
        sum(is_high_risk)::BIGINT AS high_risk_readings
    FROM {{scored_readings}}
    GROUP BY station_key
), floods AS (
    SELECT station_key, count(*) AS episodes, sum(event_duration_hours) AS hours
    FROM {{fact_flood_events}}
    GROUP BY station_key
)
SELECT
    station_key, station_name, river_name, region, record.* EXCLUDE (station_key),
    coalesce(episodes, 0) AS flood_event_count, coalesce(hours, 0) AS flood_hours
FROM record
JOIN {{dim_stations}} USING (station_key)
LEFT JOIN floods USING (station_key)
