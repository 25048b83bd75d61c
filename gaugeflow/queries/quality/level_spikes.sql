WITH framed AS (
    SELECT
        *,
        lag(water_level) OVER series AS previous_level,
        lead(water_level) OVER series AS next_level
    FROM {{silver_readings}}
    WINDOW series AS (PARTITION BY station_id ORDER BY reading_datetime)
    QUALIFY lag(reading_datetime) OVER series >= reading_datetime - INTERVAL 2 HOURS
        AND lead(reading_datetime) OVER series <= reading_datetime + INTERVAL 2 HOURS
)
SELECT
    station_id, reading_datetime, water_level, previous_level, next_level,
    water_level - list_sort([previous_level, water_level, next_level])[2] AS jump
FROM framed
WHERE abs(jump) > 0.5
