WITH known AS (SELECT * FROM reading_items WHERE kafka_timestamp <= '2025-12-01T00:00:00Z'),
reading_items AS (SELECT * FROM known)
SELECT station_id, reading_datetime, water_level, kafka_timestamp AS delivered_at
FROM {{current_readings}}
