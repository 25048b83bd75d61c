-- The station messages with the columns of station_items that silver uses.
SELECT
    * EXCLUDE (item),
    if(json_type(item, '$."@id"') = 'VARCHAR', item ->> '$."@id"', NULL) AS station_uri,
    if(json_type(item, '$.label') = 'VARCHAR', item ->> '$.label', NULL) AS station_label,
    if(json_type(item, '$.riverName') = 'VARCHAR', item ->> '$.riverName', NULL) AS river_name,
    if(json_type(item, '$.town') = 'VARCHAR', item ->> '$.town', NULL) AS town,
    item ->> '$.catchmentName' AS catchment_name,
    try_cast((item -> '$.lat')::VARCHAR AS DOUBLE) AS lat,
    try_cast((item -> '$.long')::VARCHAR AS DOUBLE) AS lon,
    item ->> '$.easting' AS easting,
    item ->> '$.northing' AS northing,
    struct_pack(
        scale_uri := item ->> '$.stageScale."@id"',
        typical_low := try_cast((item -> '$.stageScale.typicalLow')::VARCHAR AS DOUBLE),
        typical_high := try_cast((item -> '$.stageScale.typicalHigh')::VARCHAR AS DOUBLE),
        max_on_record := try_cast((item -> '$.stageScale.maxOnRecord')::VARCHAR AS DOUBLE)
    ) AS stage_scale,
    item ->> '$.type[*]' AS type_uris
FROM {{message_items}}
WHERE kafka_topic = 'stations'
