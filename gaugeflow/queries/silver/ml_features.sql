SELECT
    station_id, reading_datetime, water_level,
    lag(water_level) OVER series AS previous_level,
    water_level - previous_level AS level_change,
    avg(water_level) OVER (series ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS rolling_avg_3h,
    stddev(water_level) OVER (series ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS rolling_std_3h,
    hour(reading_datetime)::INT AS hour,
    dayofweek(reading_datetime)::INT + 1 AS day_of_week,
    (day_of_week IN (1, 7))::INT AS is_weekend
FROM {{current_readings}}
WINDOW series AS (PARTITION BY station_id ORDER BY reading_datetime)
