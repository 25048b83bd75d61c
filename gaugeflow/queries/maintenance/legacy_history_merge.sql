WITH deliveries AS (
    SELECT
        regexp_extract(station_id, '[^/]*$') AS station_id,
        date_trunc('second', timezone('UTC', reading_datetime)) AS reading_datetime,
        water_level,
        timezone('UTC', coalesce(entered_at, reading_datetime)) AS kafka_timestamp,
        'database' AS kafka_topic,
        reading_id AS kafka_offset
    FROM legacy_readings
    UNION ALL BY NAME
    SELECT * FROM {{current_readings}}
)
SELECT station_id, reading_datetime, water_level
FROM deliveries
WHERE station_id <> '' AND reading_datetime IS NOT NULL AND water_level BETWEEN -10 AND 50
QUALIFY row_number() OVER (
    PARTITION BY station_id, reading_datetime
    ORDER BY kafka_timestamp DESC, kafka_topic DESC, kafka_offset DESC
) = 1
