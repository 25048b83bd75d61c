WITH reading_items AS {{message_reading_items}}
SELECT station_id, reading_datetime, water_level, kafka_topic, kafka_timestamp
FROM {{valid_readings}}
QUALIFY row_number() OVER (
    PARTITION BY station_id, reading_datetime
    ORDER BY kafka_timestamp, kafka_topic, kafka_partition, kafka_offset, item_pos
) = 1
