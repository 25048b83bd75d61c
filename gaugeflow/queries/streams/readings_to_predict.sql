WITH merged AS {{merged_reading_items}},
readings AS (WITH reading_items AS (SELECT * FROM merged) SELECT * FROM {{silver_readings}})
SELECT station_id, reading_datetime, water_level, CASE
    WHEN lead(reading_datetime) OVER series <= reading_datetime + INTERVAL 24 HOURS
    THEN lead(water_level) OVER series
END AS next_level
FROM readings
WHERE reading_datetime >= TIMESTAMP '2025-12-29'
WINDOW series AS (PARTITION BY station_id ORDER BY reading_datetime)
