SELECT
    flood_id, severity, severity_level, description, ea_area_name, area_id, county,
    area_description, is_tidal, message_text, time_raised, time_message_changed
FROM {{typed_warnings}}
WHERE severity IN ('Severe Flood Warning', 'Flood Warning', 'Flood Alert')
QUALIFY row_number() OVER (
    PARTITION BY flood_id
    ORDER BY time_message_changed DESC NULLS LAST,
        kafka_timestamp DESC, kafka_topic DESC, kafka_partition DESC, kafka_offset DESC,
        item_pos DESC
) = 1
