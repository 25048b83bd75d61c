SELECT
    station_id,
    count(*) AS row_count,
    count(DISTINCT struct_pack(station_name, river_name, town, latitude, longitude))
        AS attribute_sets
FROM {{valid_stations}}
GROUP BY station_id
HAVING row_count > 1
