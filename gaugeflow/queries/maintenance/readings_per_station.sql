-- What each station's group of files holds, without the number that the group happened to get.
SELECT
    station_id,
    count(*) AS reading_count,
    min(reading_datetime) AS first_reading,
    max(reading_datetime) AS last_reading,
    max(water_level) AS max_level,
    1::BIGINT AS group_count
FROM {{silver_readings}}
GROUP BY station_id
