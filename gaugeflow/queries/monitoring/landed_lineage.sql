-- The lineage of every landed item, with the name of its table.
SELECT 'reading_items' AS table_name, COLUMNS('kafka_') FROM reading_items
UNION ALL BY NAME SELECT 'station_items' AS table_name, COLUMNS('kafka_') FROM station_items
UNION ALL BY NAME SELECT 'warning_items' AS table_name, COLUMNS('kafka_') FROM warning_items
UNION ALL BY NAME SELECT 'area_items' AS table_name, COLUMNS('kafka_') FROM area_items
