-- Every valid delivery of a reading, repeats included.
SELECT * FROM {{typed_readings}}
WHERE station_id IS NOT NULL AND reading_datetime IS NOT NULL AND water_level BETWEEN -10 AND 50
