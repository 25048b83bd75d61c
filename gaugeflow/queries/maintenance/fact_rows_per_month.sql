-- The rows in each month of the three facts.
SELECT *, count(*) AS "rows"
FROM (
    SELECT 'gold/fact_water_levels' AS table_name, year, month FROM {{scored_readings}}
    UNION ALL
    SELECT 'gold/fact_daily_summary', year, month FROM {{fact_daily_summary}}
    UNION ALL
    SELECT 'gold/fact_flood_events', year(event_start), month(event_start)
    FROM {{fact_flood_events}}
)
GROUP BY ALL
