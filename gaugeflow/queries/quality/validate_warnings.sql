SELECT
    kafka_partition, kafka_offset, item_pos,
    CASE WHEN json_type(item, '$."@id"') = 'VARCHAR'
        THEN nullif(regexp_extract(item ->> '$."@id"', '[^/]*$'), '')
    END AS flood_id,
    CASE
        WHEN json_exists(item, '$."@id"') IS NOT TRUE THEN 'missing_id'
        WHEN NOT json_exists(item, '$.severity') THEN 'missing_severity'
        WHEN NOT json_exists(item, '$.floodArea') THEN 'missing_flood_area'
        WHEN (item ->> '$.severity') IN ('Severe Flood Warning', 'Flood Warning', 'Flood Alert')
            THEN 'valid'
        ELSE 'invalid_severity'
    END AS verdict
FROM {{message_items}}
WHERE kafka_topic = 'flood-warnings'
