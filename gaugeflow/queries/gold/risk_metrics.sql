SELECT
    region, year, month,
    count(DISTINCT station_key) AS stations_reporting,
    count(DISTINCT station_key) FILTER (is_high_risk = 1) AS stations_at_risk,
    count(*) AS reading_count,
    100 * avg(is_high_risk) AS high_risk_percentage,
    avg(risk_score) AS avg_risk_score
FROM {{scored_readings}}
JOIN {{dim_stations}} USING (station_key)
GROUP BY region, year, month
