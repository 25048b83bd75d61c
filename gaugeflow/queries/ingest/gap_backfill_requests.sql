WITH expected AS (
    SELECT *, unnest(range(DATE '2025-11-29', DATE '2025-12-29', INTERVAL 1 DAY))::DATE AS full_date
    FROM {{reporting_periods}}
),
delivered AS (
    SELECT station_id, reading_datetime::DATE AS full_date, count(*) AS readings
    FROM {{silver_readings}}
    GROUP BY ALL
)
SELECT
    station_id,
    count(*)::INT AS missing_days,
    'id/stations/' || station_id || '/readings' AS endpoint,
    min(full_date)::VARCHAR AS startdate,
    max(full_date)::VARCHAR AS enddate
FROM expected
LEFT JOIN delivered USING (station_id, full_date)
WHERE readings IS NULL OR readings < 86400 // period_seconds
GROUP BY station_id
