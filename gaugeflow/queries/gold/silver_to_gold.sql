WITH objects (object_name, object_kind, row_count, high_risk) AS (
    SELECT 'dim_time', 'TABLE', count(*), NULL FROM {{dim_time}}
    UNION ALL
    SELECT 'dim_stations', 'TABLE', count(*), NULL FROM {{dim_stations}}
    UNION ALL
    SELECT 'fact_water_levels', 'TABLE', count(*), sum(is_high_risk) FROM {{scored_readings}}
    UNION ALL
    SELECT 'fact_daily_summary', 'TABLE', count(*), sum(high_risk_readings)
    FROM {{fact_daily_summary}}
    UNION ALL
    SELECT 'fact_flood_events', 'TABLE', count(*), sum(reading_count) FROM {{fact_flood_events}}
    UNION ALL
    SELECT 'dashboard_summary', 'TABLE', count(*), sum(risk_events) FROM {{dashboard_summary}}
    UNION ALL
    SELECT 'v_station_performance', 'VIEW', count(*), sum(high_risk_events)
    FROM {{v_station_performance}}
    UNION ALL
    SELECT 'v_daily_trends', 'VIEW', count(*), sum(high_risk_readings) FROM {{v_daily_trends}}
    UNION ALL
    SELECT 'v_regional_analysis', 'VIEW', count(*), sum(total_high_risk_events)
    FROM {{v_regional_analysis}}
)
SELECT
    object_name, object_kind, row_count,
    if(object_name LIKE 'dim%', NULL, coalesce(high_risk, 0))::BIGINT AS high_risk_total
FROM objects
