SELECT
    topic,
    utc_time AS silent_from,
    lead(utc_time) OVER (PARTITION BY topic ORDER BY utc_time) AS silent_until,
    (epoch_us(coalesce(silent_until, TIMESTAMP '2026-01-05')) - epoch_us(utc_time)) / 60e6
        AS silent_minutes
FROM {{bronze_messages}}
WHERE utc_time <= TIMESTAMP '2026-01-05'
QUALIFY silent_minutes > 30
