WITH marked AS (
    SELECT *, (
        lag(water_level) OVER series = water_level
        AND reading_datetime <= lag(reading_datetime) OVER series + INTERVAL 24 HOURS
    ) IS NOT TRUE AS starts_spell
    FROM {{silver_readings}}
    WINDOW series AS (PARTITION BY station_id ORDER BY reading_datetime)
), numbered AS (
    SELECT
        *, sum(starts_spell::INT) OVER (PARTITION BY station_id ORDER BY reading_datetime) AS spell
    FROM marked
)
SELECT
    station_id,
    min(reading_datetime) AS stuck_from,
    max(reading_datetime) AS stuck_until,
    (epoch(stuck_until) - epoch(stuck_from)) / 3600 AS stuck_hours,
    count(*) AS reading_count,
    water_level
FROM numbered
GROUP BY station_id, spell, water_level
HAVING count(*) >= 12
