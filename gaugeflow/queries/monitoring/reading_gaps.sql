WITH steps AS (
    SELECT
        station_id,
        lag(reading_datetime) OVER (PARTITION BY station_id ORDER BY reading_datetime) AS gap_start,
        reading_datetime AS gap_end
    FROM {{silver_readings}}
)
SELECT *, date_diff('second', gap_start, gap_end) // period_seconds - 1 AS missing_readings
FROM steps
JOIN {{reporting_periods}} USING (station_id)
WHERE missing_readings > 0
