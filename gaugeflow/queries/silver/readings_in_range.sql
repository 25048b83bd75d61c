SELECT station_id, reading_datetime, water_level
FROM {{silver_readings}}
WHERE reading_datetime::DATE BETWEEN DATE '2025-11-15' AND DATE '2025-12-15'
ORDER BY reading_datetime DESC, station_id
