WITH merged AS {{merged_reading_items}}, reading_items AS (SELECT * FROM merged)
SELECT * FROM {{ml_features}}
