WITH readings AS (
    SELECT 'typed_readings' AS table_name, station_id, reading_datetime, water_level
    FROM {{typed_readings}}
    UNION ALL
    SELECT 'silver_readings', station_id, reading_datetime, water_level FROM {{silver_readings}}
), days AS (
    SELECT table_name, reading_datetime::DATE AS day, count(*) AS readings
    FROM readings
    WHERE day IS NOT NULL
    GROUP BY ALL
), tables AS (
    SELECT
        names.table_name,
        count(readings.table_name) AS record_count,
        record_count - count(station_id) AS null_station_id,
        record_count - count(reading_datetime) AS null_reading_datetime,
        record_count - count(water_level) AS null_water_level,
        count(station_id || '/' || reading_datetime)
            - count(DISTINCT station_id || '/' || reading_datetime) AS duplicates,
        count(*) FILTER (water_level NOT BETWEEN -10 AND 50) AS "range",
        count(station_id) FILTER (
            station_id NOT IN (SELECT station_id FROM {{clean_stations}})
        ) AS "references",
        (
            SELECT coalesce(max(day) - min(day) + 1 - count(*) FILTER (days.readings >= 1000), 0)
            FROM days
            WHERE days.table_name = names.table_name
        ) AS volume
    FROM (VALUES ('typed_readings'), ('silver_readings')) AS names (table_name)
    LEFT JOIN readings ON readings.table_name = names.table_name
    GROUP BY names.table_name
)
SELECT
    'silver' AS layer, table_name, check_name, record_count, error_count,
    if(
        1000 * error_count > record_count * CASE
            WHEN check_name LIKE 'null%' THEN 20 WHEN check_name = 'duplicates' THEN 1 ELSE 0
        END,
        'FAIL', 'PASS'
    ) AS status
FROM tables
UNPIVOT (error_count FOR check_name IN (
    null_station_id, null_reading_datetime, null_water_level, duplicates, "range", "references",
    volume
))
