SELECT
    check_id, layer, table_name, check_name, check_status AS status, error_count, record_count,
    null_count,
    100 * null_count / nullif(record_count, 0) AS null_percentage,
    timezone('UTC', check_timestamp) AS check_timestamp
FROM check_log
WHERE check_log.check_timestamp >= '2025-12-29T00:00:00Z'
ORDER BY check_timestamp DESC
