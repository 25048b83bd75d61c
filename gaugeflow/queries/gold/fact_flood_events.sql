WITH marked AS (
    SELECT *, (
        lag(is_high_risk) OVER series = 1
        AND reading_datetime <= lag(reading_datetime) OVER series + INTERVAL 24 HOURS
    ) IS NOT TRUE AS starts_episode
    FROM {{scored_readings}}
    WINDOW series AS (PARTITION BY station_key ORDER BY reading_datetime)
), numbered AS (
    SELECT
        *,
        sum(starts_episode::INT) OVER (PARTITION BY station_key ORDER BY reading_datetime)
            AS episode
    FROM marked
    WHERE is_high_risk = 1
), episodes AS (
    SELECT
        station_key,
        min(reading_datetime) AS event_start,
        max(reading_datetime) AS event_end,
        (epoch(event_end) - epoch(event_start)) / 3600 AS event_duration_hours,
        count(*) AS reading_count,
        max(water_level) AS peak_water_level
    FROM numbered
    GROUP BY station_key, episode
)
SELECT episodes.*, CASE
    WHEN peak_water_level >= max_on_record_value THEN 'SEVERE'
    WHEN peak_water_level >= (typical_high + max_on_record_value) / 2 THEN 'MODERATE'
    ELSE 'MINOR'
END AS event_severity
FROM episodes
JOIN {{dim_stations}} USING (station_key)
