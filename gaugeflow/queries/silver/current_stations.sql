-- The latest valid delivery of each station.
SELECT * FROM {{valid_stations}}
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY kafka_timestamp DESC, kafka_topic DESC, kafka_partition DESC, kafka_offset DESC,
        item_pos DESC
) = 1
