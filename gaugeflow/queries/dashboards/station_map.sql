SELECT
    station_key, station_name, latitude, longitude, flood_risk_category,
    sum(is_high_risk)::BIGINT AS high_risk_events
FROM {{scored_readings}}
JOIN {{dim_stations}} USING (station_key)
GROUP BY ALL
