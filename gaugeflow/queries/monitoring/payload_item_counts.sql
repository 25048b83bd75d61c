SELECT
    topic,
    utc_time::DATE AS broker_date,
    count(*) AS message_count,
    count(*) - count(items) AS without_items,
    count(*) FILTER (items = 0) AS empty_responses,
    coalesce(sum(items), 0)::BIGINT AS item_count,
    max(items)::INT AS max_items
FROM (
    SELECT *, CASE
        WHEN json_type(document, '$.items') = 'ARRAY' THEN json_array_length(document, '$.items')
    END AS items
    FROM {{message_texts}}
)
GROUP BY ALL
