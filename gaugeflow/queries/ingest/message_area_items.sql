-- The area messages with the columns of area_items, apart from the boundary.
SELECT
    * EXCLUDE (item),
    if(json_type(item, '$."@id"') = 'VARCHAR', item ->> '$."@id"', NULL) AS area_uri,
    item ->> '$.county' AS county,
    item ->> '$.description' AS description,
    item ->> '$.riverName' AS river_name,
    try_cast((item -> '$.lat')::VARCHAR AS DOUBLE) AS lat,
    try_cast((item -> '$.long')::VARCHAR AS DOUBLE) AS lon
FROM {{message_items}}
WHERE kafka_topic = 'flood-areas'
