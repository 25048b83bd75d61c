SELECT event_duration_hours, count(*) AS frequency FROM {{fact_flood_events}} GROUP BY ALL
