SELECT
    station_id, reading_datetime, water_level,
    year(reading_datetime)::INT AS year, month(reading_datetime)::INT AS month
FROM {{current_readings}}
