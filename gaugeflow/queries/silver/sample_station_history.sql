SELECT station_id, reading_datetime, water_level
FROM {{silver_readings}}
WHERE reading_datetime::DATE BETWEEN DATE '2025-11-29' AND DATE '2025-12-29' AND station_id IN (
    SELECT regexp_extract(station_uri, '[^/]*$')
    FROM (SELECT DISTINCT * FROM station_items)
    WHERE list_contains([regexp_extract(uri, '[^/]*$') FOR uri IN type_uris], 'SingleLevel')
    ORDER BY kafka_timestamp, kafka_topic, kafka_partition, kafka_offset, item_pos
    LIMIT 3
)
