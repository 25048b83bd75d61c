SELECT
    coalesce(topic, 'other') AS feed,
    timezone('UTC', called_at)::DATE AS call_date,
    count(*) AS call_count,
    count(*) FILTER (attempt > 1) AS retry_count,
    100 * avg(((http_status BETWEEN 200 AND 299) IS NOT TRUE)::INT) AS failure_percentage,
    avg(latency_ms) AS avg_latency_ms,
    max(latency_ms) AS max_latency_ms,
    timezone('UTC', max(called_at) FILTER (http_status BETWEEN 200 AND 299)) AS last_success
FROM {{calls_with_topic}}
GROUP BY feed, call_date
