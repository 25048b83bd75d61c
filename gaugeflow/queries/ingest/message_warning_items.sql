-- The warning messages with the columns of warning_items.
SELECT
    * EXCLUDE (item),
    if(json_type(item, '$."@id"') = 'VARCHAR', item ->> '$."@id"', NULL) AS warning_uri,
    item ->> '$.severity' AS severity,
    try_cast((item -> '$.severityLevel')::VARCHAR AS INT) AS severity_level,
    item ->> '$.description' AS description,
    item ->> '$.eaAreaName' AS ea_area_name,
    struct_pack(
        area_uri := item ->> '$.floodArea."@id"',
        county := item ->> '$.floodArea.county',
        description := item ->> '$.floodArea.description'
    ) AS flood_area,
    if(json_type(item, '$.isTidal') = 'BOOLEAN', (item ->> '$.isTidal') = 'true', NULL) AS is_tidal,
    item ->> '$.message' AS message_text,
    item ->> '$.timeRaised' AS time_raised,
    item ->> '$.timeMessageChanged' AS time_message_changed
FROM {{message_items}}
WHERE kafka_topic = 'flood-warnings'
