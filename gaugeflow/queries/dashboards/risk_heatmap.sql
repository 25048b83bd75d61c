SELECT region, season, count(*) FILTER (is_high_risk = 1) AS risk_events
FROM {{scored_readings}}
JOIN {{dim_stations}} USING (station_key)
JOIN {{dim_time}} USING (time_key)
GROUP BY ALL
