SELECT 'readings_to_stations' AS relation, station_id AS missing_id, count(*) AS child_rows
FROM {{silver_readings}}
ANTI JOIN {{clean_stations}} USING (station_id)
GROUP BY station_id
UNION ALL
SELECT 'warnings_to_areas', area_id, count(*)
FROM {{silver_warnings}}
ANTI JOIN {{silver_flood_areas}} USING (area_id)
WHERE area_id IS NOT NULL
GROUP BY area_id
