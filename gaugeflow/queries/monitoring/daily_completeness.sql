WITH station_days AS (
    SELECT
        station_id,
        reading_datetime::DATE AS full_date,
        count(*) >= 86400 // period_seconds AS is_full
    FROM {{silver_readings}}
    JOIN {{reporting_periods}} USING (station_id)
    GROUP BY station_id, full_date, period_seconds
), in_service AS (
    SELECT
        station_id,
        unnest(range(min(full_date), DATE '2025-12-29', INTERVAL 1 DAY))::DATE AS full_date
    FROM station_days
    GROUP BY station_id
)
SELECT
    full_date,
    count(*) AS expected_stations,
    count(*) FILTER (is_full) AS complete_stations,
    100 * complete_stations / expected_stations AS complete_percentage,
    100 * complete_stations > 95 * expected_stations AS meets_target
FROM in_service
LEFT JOIN station_days USING (station_id, full_date)
GROUP BY full_date
