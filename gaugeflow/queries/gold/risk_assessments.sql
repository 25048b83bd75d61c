SELECT
    station_key, region, flood_risk_category, reading_datetime, water_level, is_high_risk,
    risk_score,
    water_level - lead(water_level) OVER newest_first AS level_change,
    ['FALLING', 'STEADY', 'RISING'][sign(level_change) + 2] AS trend
FROM {{scored_readings}}
JOIN {{dim_stations}} USING (station_key)
WINDOW newest_first AS (PARTITION BY station_key ORDER BY reading_datetime DESC)
QUALIFY row_number() OVER newest_first = 1
