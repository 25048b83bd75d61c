SELECT
    floor(latitude / 0.25)::INT AS cell_lat,
    floor(longitude / 0.25)::INT AS cell_lon,
    count(DISTINCT station_key) AS station_count,
    count(water_level) AS reading_count,
    count(*) FILTER (is_high_risk = 1) AS high_risk_events,
    avg(risk_score) AS avg_risk_score
FROM {{dim_stations}}
LEFT JOIN {{scored_readings}} USING (station_key)
GROUP BY ALL
