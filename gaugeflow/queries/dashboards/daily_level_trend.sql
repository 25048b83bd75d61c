SELECT full_date, avg(station_mean) AS avg_level
FROM (
    SELECT station_key, reading_datetime::DATE AS full_date, avg(water_level) AS station_mean
    FROM {{scored_readings}}
    WHERE year = 2025
    GROUP BY ALL
)
GROUP BY full_date
ORDER BY full_date
