SELECT
    table_name,
    timezone('UTC', max(kafka_timestamp)) AS last_update,
    count(kafka_timestamp) AS record_count,
    count(*) FILTER (kafka_timestamp >= '2025-12-28T00:00:00Z') AS recent_records
FROM (
    SELECT unnest(['reading_items', 'station_items', 'warning_items', 'area_items']) AS table_name
)
LEFT JOIN {{landed_lineage}} USING (table_name)
GROUP BY table_name
