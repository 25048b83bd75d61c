WITH steps AS (
    SELECT
        *,
        lead(reading_datetime) OVER series AS next_time,
        lead(water_level) OVER series AS next_level
    FROM {{silver_readings}}
    WINDOW series AS (PARTITION BY station_id ORDER BY reading_datetime)
),
hours_between AS (
    SELECT *, unnest(
        range(date_trunc('hour', reading_datetime) + INTERVAL 1 HOUR, next_time, INTERVAL 1 HOUR)
    ) AS hour_start
    FROM steps
    WHERE next_time <= reading_datetime + INTERVAL 6 HOURS
)
SELECT station_id, reading_datetime AS hour_start, water_level, false AS is_interpolated
FROM steps
WHERE reading_datetime = date_trunc('hour', reading_datetime)
UNION ALL
SELECT
    station_id, hour_start,
    water_level + (next_level - water_level)
        * epoch(hour_start - reading_datetime) / epoch(next_time - reading_datetime),
    true
FROM hours_between
