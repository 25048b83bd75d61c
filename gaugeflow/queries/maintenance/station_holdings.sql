-- What silver holds for each station, listed or not.
SELECT
    station_id,
    count(latitude) > 0 AS is_listed,
    any_value(station_name) AS station_name,
    count(water_level) AS reading_count,
    min(reading_datetime) AS first_reading,
    max(reading_datetime) AS last_reading,
    avg(water_level) AS avg_water_level
FROM {{silver_readings}}
FULL JOIN {{clean_stations}} USING (station_id)
GROUP BY station_id
