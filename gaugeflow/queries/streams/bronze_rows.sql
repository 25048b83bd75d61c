-- The bronze tables, without the time at which the job ran.
SELECT
    topic AS kafka_topic, msg_partition AS kafka_partition, msg_offset AS kafka_offset,
    utc_time AS kafka_timestamp, payload_text AS json_data,
    year(utc_time)::INT AS year, month(utc_time)::INT AS month, day(utc_time)::INT AS day
FROM {{bronze_messages}}
