WITH earlier AS {{silver_warnings}},
merged AS (SELECT * FROM warning_items UNION ALL BY NAME SELECT * FROM {{message_warning_items}}),
later AS (WITH warning_items AS (SELECT * FROM merged) SELECT * FROM {{silver_warnings}})
SELECT later.*, CASE
    WHEN earlier.flood_id IS NULL THEN 'INSERTED'
    WHEN earlier IS DISTINCT FROM later THEN 'UPDATED'
    ELSE 'UNCHANGED'
END AS change_kind
FROM later
LEFT JOIN earlier ON earlier.flood_id = later.flood_id
