-- The parsed bronze table of warnings, without the time of ingestion.
SELECT
    topic AS kafka_topic, msg_partition AS kafka_partition, msg_offset AS kafka_offset,
    utc_time AS kafka_timestamp,
    document ->> '$.meta.publisher' AS publisher,
    len(items)::INT AS item_count,
    [
        if(json_type(item, '$.severity') = 'VARCHAR', item ->> '$.severity', NULL)
        FOR item IN items
    ] AS severities
FROM (
    SELECT *, CASE
        WHEN json_type(document, '$.items') = 'ARRAY' THEN json_extract(document, '$.items[*]')
    END AS items
    FROM {{message_texts}}
    WHERE topic = 'flood-warnings'
)
