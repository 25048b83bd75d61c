SELECT
    topic, msg_partition, msg_offset, utc_time AS broker_time,
    CASE
        WHEN topic NOT IN
            ('stations', 'water-levels', 'historical-readings', 'flood-warnings', 'flood-areas')
            THEN 'unknown_topic'
        WHEN coalesce(payload_text, '') = '' THEN 'empty_payload'
        WHEN document IS NULL THEN 'invalid_json'
    END AS reason,
    payload_text
FROM {{message_texts}}
WHERE reason IS NOT NULL
