WITH earlier AS {{silver_readings}},
merged AS {{merged_reading_items}},
later AS (WITH reading_items AS (SELECT * FROM merged) SELECT * FROM {{silver_readings}})
SELECT station_id, reading_datetime, later.water_level, CASE
    WHEN earlier.water_level IS NULL THEN 'INSERTED'
    WHEN earlier.water_level <> later.water_level THEN 'UPDATED'
    ELSE 'UNCHANGED'
END AS change_kind
FROM later
LEFT JOIN earlier USING (station_id, reading_datetime)
