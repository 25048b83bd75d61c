-- The latest valid delivery of each station and instant, with its lineage.
SELECT * FROM {{valid_readings}}
QUALIFY row_number() OVER (
    PARTITION BY station_id, reading_datetime
    ORDER BY kafka_timestamp DESC, kafka_topic DESC, kafka_partition DESC, kafka_offset DESC,
        item_pos DESC
) = 1
