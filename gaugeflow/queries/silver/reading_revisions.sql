WITH readings AS (
    SELECT
        reading_datetime, station_id,
        list(
            water_level
            ORDER BY kafka_timestamp, kafka_topic, kafka_partition, kafka_offset, item_pos
        ) AS levels,
        min(kafka_timestamp) AS first_delivered,
        max(kafka_timestamp) AS last_delivered
    FROM {{valid_readings}}
    GROUP BY ALL
)
SELECT
    reading_datetime, station_id, levels[1] AS first_level, levels[-1] AS water_level,
    first_delivered, last_delivered
FROM readings
WHERE levels[1] <> levels[-1]
