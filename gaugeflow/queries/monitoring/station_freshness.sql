SELECT
    station_id,
    max(reading_datetime) FILTER (reading_datetime <= TIMESTAMP '2025-12-29') AS last_reading,
    (epoch(TIMESTAMP '2025-12-29') - epoch(last_reading)) / 60 AS age_minutes,
    coalesce(age_minutes > 30, true) AS is_stale
FROM {{clean_stations}}
LEFT JOIN {{silver_readings}} USING (station_id)
GROUP BY station_id
