SELECT
    topic AS kafka_topic, msg_partition AS kafka_partition, msg_offset AS kafka_offset,
    utc_time AS kafka_timestamp, utc_time::DATE::VARCHAR AS date_str, payload_text AS json_data
FROM {{bronze_messages}}
