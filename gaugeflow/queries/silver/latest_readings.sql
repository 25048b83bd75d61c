SELECT
    station_id,
    max(reading_datetime) AS reading_datetime,
    arg_max(water_level, reading_datetime) AS water_level
FROM {{silver_readings}}
GROUP BY station_id
