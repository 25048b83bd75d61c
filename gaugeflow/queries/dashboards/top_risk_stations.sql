SELECT
    station_key, station_name, river_name, town, flood_risk_category,
    sum(is_high_risk)::BIGINT AS high_risk_events,
    avg(risk_score) AS avg_risk_score
FROM {{scored_readings}}
JOIN {{dim_stations}} USING (station_key)
GROUP BY ALL
ORDER BY high_risk_events DESC, station_key
LIMIT 20
