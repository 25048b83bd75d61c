SELECT
    topic,
    date_trunc('minute', timezone('UTC', broker_time)) AS window_start,
    count(*) AS message_count,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM topic_messages
GROUP BY ALL
