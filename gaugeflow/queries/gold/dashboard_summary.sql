SELECT
    region,
    reading_datetime::DATE AS full_date,
    avg(water_level) AS avg_level,
    max(water_level) AS max_level,
    sum(is_high_risk)::BIGINT AS risk_events
FROM {{scored_readings}}
JOIN {{dim_stations}} USING (station_key)
GROUP BY ALL
