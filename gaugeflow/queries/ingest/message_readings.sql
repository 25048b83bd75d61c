WITH reading_items AS {{message_reading_items}}
SELECT
    kafka_topic, kafka_partition, kafka_offset, item_pos, kafka_timestamp,
    station_id, reading_datetime, water_level
FROM {{typed_readings}}
