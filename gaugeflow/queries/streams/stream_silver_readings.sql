WITH reading_items AS {{message_reading_items}}
SELECT station_id, reading_datetime, water_level, kafka_timestamp FROM {{current_readings}}
