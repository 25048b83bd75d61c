WITH periods AS MATERIALIZED {{warning_periods}}
SELECT station_key, reading_datetime, river_name, water_level, EXISTS (
    SELECT * FROM periods
    WHERE periods.river_name = stations.river_name
        AND reading_datetime BETWEEN time_raised AND time_message_changed
)::INT AS under_warning
FROM {{scored_readings}}
JOIN {{dim_stations}} AS stations USING (station_key)
