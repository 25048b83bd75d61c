-- The held-out examples of the warning classifier.
SELECT station_key, reading_datetime, under_warning
FROM {{warning_labelled_readings}}
JOIN {{dim_stations}} USING (station_key)
WHERE typical_high IS NOT NULL AND reading_datetime >= TIMESTAMP '2025-10-01'
