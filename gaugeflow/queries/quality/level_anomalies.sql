SELECT
    station_id, reading_datetime, water_level,
    avg(water_level) OVER station AS station_mean,
    stddev(water_level) OVER station AS station_stddev,
    (water_level - station_mean) / station_stddev AS z_score
FROM {{silver_readings}}
WINDOW station AS (PARTITION BY station_id)
QUALIFY min(water_level) OVER station < max(water_level) OVER station AND abs(z_score) > 3
