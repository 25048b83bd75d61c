WITH reading_items AS {{message_reading_items}},
station_items AS {{message_station_items}},
identified AS (
    SELECT
        kafka_topic,
        if(json_type(item, '$."@id"') = 'VARCHAR', item ->> '$."@id"', NULL) AS uri,
        nullif(regexp_extract(uri, '[^/]*$'), '') AS id,
        item ->> '$.severity' AS severity
    FROM {{message_items}}
),
counts (table_name, rows_in, valid, rows_out) AS (
    SELECT
        'stations', count(*),
        (SELECT count(*) FROM {{valid_stations}}), (SELECT count(*) FROM {{current_stations}})
    FROM station_items
    UNION ALL
    SELECT
        'readings', count(*),
        (SELECT count(*) FROM {{valid_readings}}), (SELECT count(*) FROM {{current_readings}})
    FROM reading_items
    UNION ALL
    SELECT 'warnings', count(*), count(valid_id), count(DISTINCT valid_id)
    FROM (
        SELECT if(severity IN ('Severe Flood Warning', 'Flood Warning', 'Flood Alert'), id, NULL)
        FROM identified WHERE kafka_topic = 'flood-warnings'
    ) AS warnings (valid_id)
    UNION ALL
    SELECT 'flood_areas', count(*), count(id), count(DISTINCT id)
    FROM identified WHERE kafka_topic = 'flood-areas'
    UNION ALL
    SELECT 'ml_features', count(*), count(*), count(*) FROM {{current_readings}}
)
SELECT table_name, rows_in, rows_in - valid AS quarantined, valid - rows_out AS superseded, rows_out
FROM counts
