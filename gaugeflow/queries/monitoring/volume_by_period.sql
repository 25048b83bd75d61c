WITH counts (layer, period_start, length, minimum, records) AS (
    SELECT 'bronze', date_trunc('hour', utc_time), INTERVAL 1 HOUR, 100, count(*)
    FROM {{bronze_messages}}
    GROUP BY ALL
    UNION ALL
    SELECT 'silver', date_trunc('day', reading_datetime), INTERVAL 1 DAY, 1000, count(*)
    FROM {{silver_readings}}
    GROUP BY ALL
), periods AS (
    SELECT
        layer, minimum,
        unnest(generate_series(min(period_start), max(period_start), length)) AS period_start
    FROM counts
    GROUP BY layer, minimum, length
)
SELECT
    layer, period_start,
    coalesce(records, 0) AS record_count,
    record_count >= periods.minimum AS meets_minimum
FROM periods
LEFT JOIN counts USING (layer, period_start)
