WITH declared (topic, expected) AS (
    VALUES
        ('water-levels', ['station', 'measure', 'dateTime', 'value']),
        ('historical-readings', ['station', 'measure', 'dateTime', 'value']),
        ('stations', [
            '@id', 'RLOIid', 'catchmentName', 'dateOpened', 'easting', 'label', 'lat', 'long',
            'measures', 'northing', 'notation', 'riverName', 'stageScale', 'stationReference',
            'status', 'town', 'type', 'wiskiID'
        ]),
        ('flood-warnings', [
            '@id', 'description', 'eaAreaName', 'floodArea', 'isTidal', 'message', 'severity',
            'severityLevel', 'timeMessageChanged', 'timeRaised'
        ]),
        ('flood-areas', ['@id', 'county', 'description', 'riverName', 'lat', 'long', 'boundary'])
), items AS (
    SELECT
        topic, expected,
        timezone('UTC', kafka_timestamp)::DATE AS broker_date,
        json_keys(item) AS present,
        count(*) OVER (PARTITION BY topic, broker_date) AS total_items
    FROM {{message_items}}
    JOIN declared ON topic = kafka_topic
    WHERE json_type(item) = 'OBJECT'
)
SELECT
    topic, broker_date, field_name,
    if(list_contains(present, field_name), 'ADDED', 'MISSING') AS drift_kind,
    count(*) AS affected_items,
    total_items
FROM (SELECT *, unnest(list_distinct(present || expected)) AS field_name FROM items)
WHERE list_contains(present, field_name) <> list_contains(expected, field_name)
GROUP BY ALL
