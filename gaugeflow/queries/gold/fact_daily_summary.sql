SELECT
    station_key, time_key,
    count(*) AS reading_count,
    avg(water_level) AS avg_water_level,
    max(water_level) AS max_water_level,
    min(water_level) AS min_water_level,
    stddev(water_level) AS stddev_water_level,
    sum(is_high_risk)::BIGINT AS high_risk_readings,
    avg(risk_score) AS avg_risk_score,
    year, month
FROM {{scored_readings}}
GROUP BY ALL
