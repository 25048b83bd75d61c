SELECT
    station_id, reading_datetime, water_level, station_name, river_name, town, latitude, longitude
FROM {{silver_readings}}
LEFT JOIN {{clean_stations}} USING (station_id)
