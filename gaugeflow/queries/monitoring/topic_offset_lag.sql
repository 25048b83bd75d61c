WITH landed AS (
    SELECT kafka_topic AS topic, kafka_partition AS msg_partition, max(kafka_offset) AS last_offset
    FROM {{landed_lineage}}
    GROUP BY ALL
)
SELECT
    topic, msg_partition,
    count(*) AS message_count,
    min(msg_offset) AS first_offset,
    max(msg_offset) + 1 AS end_offset,
    end_offset - first_offset - message_count AS lost_offsets,
    last_offset AS landed_offset,
    greatest(0, end_offset - coalesce(last_offset + 1, first_offset)) AS consumer_lag
FROM topic_messages
LEFT JOIN landed USING (topic, msg_partition)
GROUP BY topic, msg_partition, last_offset
