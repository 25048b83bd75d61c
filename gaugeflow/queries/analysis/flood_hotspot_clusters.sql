WITH RECURSIVE high AS (
    SELECT DISTINCT
        reading_datetime::DATE AS full_date, station_key,
        radians(latitude) AS lat, radians(longitude) AS lon
    FROM {{scored_readings}}
    JOIN {{dim_stations}} USING (station_key)
    WHERE is_high_risk = 1
), links AS (
    SELECT full_date, a.station_key AS member, b.station_key AS neighbour
    FROM high AS a
    JOIN high AS b USING (full_date)
    WHERE 2 * 6371 * asin(least(1, sqrt(
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
    ))) <= 5
), reached (full_date, station_key, member) AS (
    SELECT full_date, station_key, station_key FROM high
    UNION
    SELECT full_date, station_key, neighbour FROM reached JOIN links USING (full_date, member)
)
SELECT full_date, station_key, min(member) AS hotspot_id, count(*) AS hotspot_size
FROM reached
GROUP BY ALL
