WITH merged_readings AS {{merged_reading_items}},
merged_stations AS (
    SELECT * FROM station_items UNION ALL BY NAME SELECT * FROM {{message_station_items}}
)
SELECT 1 AS backup_no, * FROM {{station_holdings}}
UNION ALL
SELECT 2, * FROM (
    WITH reading_items AS (SELECT * FROM merged_readings),
    station_items AS (SELECT * FROM merged_stations)
    SELECT * FROM {{station_holdings}}
)
