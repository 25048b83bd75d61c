-- The time that each warning covers on its river.
SELECT river_name, severity, time_raised, time_message_changed
FROM {{silver_warnings}}
JOIN {{silver_flood_areas}} USING (area_id)
WHERE river_name <> '' AND time_raised <= time_message_changed
