SELECT
    full_date, season, region,
    sum(reading_count)::BIGINT AS total_readings,
    avg(avg_water_level) AS avg_level,
    sum(high_risk_readings)::BIGINT AS risk_events
FROM {{v_daily_trends}}
WHERE year = 2025
GROUP BY ALL
ORDER BY full_date
