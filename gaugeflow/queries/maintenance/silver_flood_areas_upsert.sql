WITH earlier AS {{silver_flood_areas}},
merged AS (SELECT * FROM area_items UNION ALL BY NAME SELECT * FROM {{message_area_items}}),
later AS (WITH area_items AS (SELECT * FROM merged) SELECT * FROM {{silver_flood_areas}})
SELECT later.*, CASE
    WHEN earlier.area_id IS NULL THEN 'INSERTED'
    WHEN earlier IS DISTINCT FROM later THEN 'UPDATED'
    ELSE 'UNCHANGED'
END AS change_kind
FROM later
LEFT JOIN earlier ON earlier.area_id = later.area_id
