WITH earlier AS {{clean_stations}},
merged AS (SELECT * FROM station_items UNION ALL BY NAME SELECT * FROM {{message_station_items}}),
later AS (WITH station_items AS (SELECT * FROM merged) SELECT * FROM {{clean_stations}})
SELECT later.*, CASE
    WHEN earlier.station_id IS NULL THEN 'INSERTED'
    WHEN earlier IS DISTINCT FROM later THEN 'UPDATED'
    ELSE 'UNCHANGED'
END AS change_kind
FROM later
LEFT JOIN earlier ON earlier.station_id = later.station_id
