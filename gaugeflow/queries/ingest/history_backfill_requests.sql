SELECT DISTINCT
    nullif(regexp_extract(station_uri, '[^/]*$'), '') AS station_id,
    'id/stations/' || station_id || '/readings' AS endpoint,
    '2025-11-29' AS startdate,
    '2025-12-29' AS enddate
FROM station_items
WHERE station_id IS NOT NULL
