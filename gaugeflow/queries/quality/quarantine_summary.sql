WITH judged AS (
    SELECT 'readings' AS table_name, kafka_timestamp::DATE AS broker_date, [
        CASE WHEN station_id IS NULL THEN 'station_missing' END,
        CASE WHEN reading_datetime IS NULL THEN 'time_invalid' END,
        CASE WHEN water_level IS NULL THEN 'level_missing' END,
        CASE WHEN water_level NOT BETWEEN -10 AND 50 THEN 'level_out_of_range' END
    ] AS violations
    FROM {{typed_readings}}
    UNION ALL
    SELECT 'stations', timezone('UTC', kafka_timestamp)::DATE, [
        CASE WHEN regexp_matches(station_uri, '[^/]$') IS NOT TRUE THEN 'station_missing' END,
        CASE WHEN lat IS NULL THEN 'latitude_missing' END,
        CASE WHEN lat NOT BETWEEN -90 AND 90 THEN 'latitude_out_of_range' END,
        CASE WHEN lon IS NULL THEN 'longitude_missing' END,
        CASE WHEN lon NOT BETWEEN -180 AND 180 THEN 'longitude_out_of_range' END
    ]
    FROM station_items
    UNION ALL
    SELECT 'warnings', timezone('UTC', kafka_timestamp)::DATE, [
        CASE WHEN regexp_matches(warning_uri, '[^/]$') IS NOT TRUE THEN 'warning_missing' END,
        CASE WHEN severity IS NULL THEN 'severity_missing' END,
        CASE WHEN severity NOT IN ('Severe Flood Warning', 'Flood Warning', 'Flood Alert')
            THEN 'severity_not_allowed'
        END
    ]
    FROM warning_items
    UNION ALL
    SELECT 'flood_areas', timezone('UTC', kafka_timestamp)::DATE, [
        CASE WHEN regexp_matches(area_uri, '[^/]$') IS NOT TRUE THEN 'area_missing' END
    ]
    FROM area_items
)
SELECT *, count(*) AS row_count
FROM (SELECT table_name, broker_date, unnest(violations) AS violation FROM judged)
WHERE violation IS NOT NULL
GROUP BY ALL
