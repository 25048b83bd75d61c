SELECT region, count(*) FILTER (is_high_risk = 1) AS risk_events
FROM {{scored_readings}}
JOIN {{dim_stations}} USING (station_key)
GROUP BY region
ORDER BY risk_events DESC
