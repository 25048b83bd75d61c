WITH edges AS (
    SELECT
        area_id, county,
        unnest(boundary) AS a,
        unnest(list_append(boundary[2:], boundary[1])) AS b
    FROM {{current_areas}}
    WHERE len(boundary) >= 3 AND list_bool_and([
        (corner.lon BETWEEN -180 AND 180 AND corner.lat BETWEEN -90 AND 90) IS TRUE
        FOR corner IN boundary
    ])
)
SELECT area_id, station_id, county, station_name
FROM edges
JOIN {{clean_stations}} ON latitude >= least(a.lat, b.lat) AND latitude < greatest(a.lat, b.lat)
WHERE longitude < a.lon + (latitude - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)
GROUP BY ALL
HAVING count(*) % 2 = 1
