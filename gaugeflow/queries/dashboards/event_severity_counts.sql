SELECT event_severity, count(*) AS event_count FROM {{fact_flood_events}} GROUP BY ALL
