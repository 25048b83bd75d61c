-- Every element of every message's items array, still as JSON.
SELECT
    topic AS kafka_topic,
    msg_partition AS kafka_partition,
    msg_offset AS kafka_offset,
    broker_time AS kafka_timestamp,
    unnest(range(len(items)))::INT AS item_pos,
    unnest(items) AS item
FROM (SELECT *, json_extract(document, '$.items[*]') AS items FROM {{message_texts}})
