WITH levels AS (
    SELECT
        region,
        count(DISTINCT station_key) AS station_count,
        avg(water_level) AS avg_water_level,
        max(water_level) AS max_water_level,
        sum(is_high_risk)::BIGINT AS total_high_risk_events
    FROM {{scored_readings}}
    JOIN {{dim_stations}} USING (station_key)
    GROUP BY region
), episodes AS (
    SELECT region, count(*) AS episodes
    FROM {{fact_flood_events}}
    JOIN {{dim_stations}} USING (station_key)
    GROUP BY region
)
SELECT levels.*, coalesce(episodes.episodes, 0) AS flood_event_count
FROM levels
LEFT JOIN episodes USING (region)
ORDER BY total_high_risk_events DESC
