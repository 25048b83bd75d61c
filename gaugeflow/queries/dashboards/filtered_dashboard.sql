SELECT
    station_key, full_date, region, station_type, flood_risk_category,
    reading_count, avg_water_level, high_risk_readings
FROM {{v_daily_trends}}
JOIN {{dim_stations}} USING (station_key, region)
WHERE full_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
    AND region IN ('North Velmark', 'South Velmark')
    AND station_type = 'SingleLevel'
    AND flood_risk_category IN ('HIGH', 'MEDIUM')
