SELECT station_id, station_name, river_name, town, latitude, longitude
FROM {{current_stations}}
WHERE list_contains(station_types, 'SingleLevel')
ORDER BY station_id
LIMIT 500
