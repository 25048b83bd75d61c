SELECT
    station_key, event_severity,
    count(*) AS event_count,
    avg(event_duration_hours) AS avg_duration,
    avg(peak_water_level) AS avg_peak_level
FROM {{fact_flood_events}}
GROUP BY ALL
ORDER BY event_count DESC
