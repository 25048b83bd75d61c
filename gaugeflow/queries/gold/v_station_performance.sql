SELECT
    station_name, river_name, region, flood_risk_category,
    count(*) AS total_readings,
    avg(water_level) AS avg_water_level,
    max(water_level) AS max_water_level,
    stddev(water_level) AS water_level_volatility,
    avg(risk_score) AS avg_risk_score,
    sum(is_high_risk)::BIGINT AS high_risk_events
FROM {{scored_readings}}
JOIN {{dim_stations}} USING (station_key)
GROUP BY ALL
