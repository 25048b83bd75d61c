SELECT * EXCLUDE (max_water_level, water_level_volatility, avg_risk_score)
FROM {{v_station_performance}}
ORDER BY
    high_risk_events DESC, station_name NULLS LAST, river_name NULLS LAST, region,
    flood_risk_category
LIMIT 10
