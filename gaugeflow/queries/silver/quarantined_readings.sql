SELECT
    kafka_topic, kafka_partition, kafka_offset, item_pos, station_uri, date_time, level_value,
    concat_ws(
        ',',
        CASE WHEN station_id IS NULL THEN 'station_missing' END,
        CASE WHEN reading_datetime IS NULL THEN 'time_invalid' END,
        CASE WHEN water_level IS NULL THEN 'level_missing' END,
        CASE WHEN water_level NOT BETWEEN -10 AND 50 THEN 'level_out_of_range' END
    ) AS violations
FROM {{typed_readings}}
WHERE violations <> ''
