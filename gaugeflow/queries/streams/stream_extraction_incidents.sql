WITH health AS {{stream_api_failure_rate}},
alerts AS (
    SELECT 'API_FAILURES' AS alert_kind, window_start FROM health WHERE failure_alert
    UNION ALL
    SELECT 'RATE_LIMIT', window_start FROM health WHERE rate_limit_alert
), steps AS (
    SELECT *, window_start - lag(window_start) OVER (PARTITION BY alert_kind ORDER BY window_start)
        AS step
    FROM alerts
), numbered AS (
    SELECT *, count(*) FILTER (step > INTERVAL 15 MINUTES)
        OVER (PARTITION BY alert_kind ORDER BY window_start) AS spell
    FROM steps
), silent_days AS (
    SELECT
        topic, silent_from, coalesce(silent_until, TIMESTAMP '2026-01-05') AS silent_to,
        unnest(generate_series(date_trunc('day', silent_from), silent_to, INTERVAL 1 DAY)) AS day
    FROM {{stream_feed_silences}}
), spells (alert_kind, subject, started_at, ended_at) AS (
    SELECT alert_kind, 'api', min(window_start), max(window_start) + INTERVAL 15 MINUTES
    FROM numbered
    GROUP BY alert_kind, spell
    UNION ALL
    SELECT
        'DATA_LAG', topic,
        greatest(silent_from, day + INTERVAL 9 HOURS), least(silent_to, day + INTERVAL 17 HOURS)
    FROM silent_days
    WHERE isodow(day) <= 5
)
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 60e6 AS duration_minutes
FROM spells
WHERE alert_kind <> 'DATA_LAG' OR duration_minutes > 30
