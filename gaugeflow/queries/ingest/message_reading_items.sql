-- The reading messages with the columns of reading_items.
SELECT
    * EXCLUDE (item),
    if(json_type(item, '$.station') = 'VARCHAR', item ->> '$.station', NULL) AS station_uri,
    if(json_type(item, '$.dateTime') = 'VARCHAR', item ->> '$.dateTime', NULL) AS date_time,
    try_cast((item -> '$.value')::VARCHAR AS DOUBLE) AS level_value
FROM {{message_items}}
WHERE kafka_topic IN ('water-levels', 'historical-readings')
