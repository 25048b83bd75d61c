SELECT
    station_key, event_start, event_severity,
    count(time_raised) AS warning_count,
    min(time_raised) AS first_raised,
    (epoch(event_start) - epoch(first_raised)) / 60 AS lead_minutes
FROM {{fact_flood_events}}
JOIN {{dim_stations}} AS stations USING (station_key)
LEFT JOIN {{warning_periods}} AS periods
    ON periods.river_name = stations.river_name
    AND time_raised <= event_end AND time_message_changed >= event_start
GROUP BY station_key, event_start, event_severity
