SELECT
    station_id, reading_datetime, water_level,
    water_level - lag(water_level) OVER series AS level_change,
    count(*) OVER recent AS readings_3h,
    avg(water_level) OVER recent AS trailing_avg_3h,
    stddev(water_level) OVER recent AS trailing_std_3h
FROM {{current_readings}}
WINDOW
    series AS (PARTITION BY station_id ORDER BY reading_datetime),
    recent AS (series RANGE BETWEEN INTERVAL 3 HOURS PRECEDING AND CURRENT ROW)
