SELECT
    station_key, full_date, year, season, is_weekend, region,
    reading_count, avg_water_level, high_risk_readings
FROM {{fact_daily_summary}}
JOIN {{dim_time}} USING (time_key, year)
JOIN {{dim_stations}} USING (station_key)
