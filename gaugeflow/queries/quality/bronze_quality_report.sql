WITH hours AS (
    SELECT topic, date_trunc('hour', utc_time) AS hour, count(*) AS messages
    FROM {{message_texts}}
    WHERE utc_time >= TIMESTAMP '2025-12-29' AND utc_time < TIMESTAMP '2026-01-05'
    GROUP BY ALL
), topics AS (
    SELECT
        topic,
        count(*) AS record_count,
        count(*) - count(payload) AS "nulls",
        count(payload) - count(DISTINCT payload) AS duplicates,
        count(payload) - count(document) AS format,
        count(*) FILTER (
            topic NOT IN
                ('stations', 'water-levels', 'historical-readings', 'flood-warnings', 'flood-areas')
        ) AS source,
        168 - (SELECT count(*) FROM hours WHERE topic = texts.topic AND messages >= 100) AS volume,
        (max(utc_time) < TIMESTAMP '2026-01-04 23:30:00')::BIGINT AS freshness
    FROM {{message_texts}} AS texts
    GROUP BY topic
)
SELECT
    'bronze' AS layer, topic AS table_name, check_name, record_count, error_count,
    if(
        100 * error_count
            > record_count
                * CASE check_name WHEN 'nulls' THEN 10 WHEN 'duplicates' THEN 1 ELSE 0 END,
        'FAIL', 'PASS'
    ) AS status
FROM topics
UNPIVOT (error_count FOR check_name IN ("nulls", duplicates, format, source, volume, freshness))
