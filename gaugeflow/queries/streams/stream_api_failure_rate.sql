SELECT
    window_start,
    count(*) AS call_count,
    count(*) - count(*) FILTER (http_status BETWEEN 200 AND 299) AS failed_count,
    count(*) FILTER (http_status = 429) AS rate_limited_count,
    100 * failed_count / call_count AS failure_percentage,
    avg(latency_ms) AS avg_latency_ms,
    100 * failed_count > 5 * call_count AS failure_alert,
    rate_limited_count > 0 AS rate_limit_alert
FROM (
    SELECT
        http_status, latency_ms,
        time_bucket(INTERVAL 5 MINUTES, timezone('UTC', called_at))
            - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM api_calls
)
GROUP BY window_start
