-- The held-out examples of the level forecast.
SELECT station_id, reading_datetime, water_level, lead(water_level) OVER series AS next_level
FROM {{silver_readings}}
WINDOW series AS (PARTITION BY station_id ORDER BY reading_datetime)
QUALIFY lead(reading_datetime) OVER series <= reading_datetime + INTERVAL 24 HOURS
    AND reading_datetime >= TIMESTAMP '2025-10-01'
