SELECT
    flood_id, severity, description, area_id, time_raised, time_message_changed,
    max(kafka_timestamp) OVER (PARTITION BY flood_id) AS last_seen
FROM {{typed_warnings}}
WHERE kafka_timestamp <= TIMESTAMP '2025-12-29'
QUALIFY row_number() OVER (
    PARTITION BY flood_id
    ORDER BY time_message_changed DESC NULLS LAST,
        kafka_timestamp DESC, kafka_topic DESC, kafka_partition DESC, kafka_offset DESC,
        item_pos DESC
) = 1
AND severity IN ('Severe Flood Warning', 'Flood Warning', 'Flood Alert')
AND last_seen >= TIMESTAMP '2025-12-28'
