-- The true numbers that the coverage report estimates.
WITH station_days AS (
    SELECT reading_datetime::DATE AS day, station_id, count(*) AS deliveries
    FROM {{valid_readings}}
    GROUP BY ALL
)
SELECT
    day AS full_date,
    sum(deliveries)::BIGINT AS delivery_count,
    count(*) AS stations_day,
    (
        SELECT count(DISTINCT station_id) FROM station_days AS earlier
        WHERE earlier.day BETWEEN station_days.day - 29 AND station_days.day
    ) AS stations_30d
FROM station_days
GROUP BY day
