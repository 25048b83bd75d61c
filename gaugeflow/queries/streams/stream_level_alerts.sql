WITH reading_items AS {{message_reading_items}}
SELECT
    kafka_partition, kafka_offset, item_pos, station_id, reading_datetime, water_level,
    coalesce(typical_high, 5) AS threshold
FROM {{valid_readings}}
LEFT JOIN {{dim_stations}} USING (station_id)
WHERE kafka_topic = 'water-levels' AND water_level > threshold
