-- The silver stations, without the time at which the job ran.
SELECT station_id, latitude, longitude, station_name, river_name, town, easting, northing
FROM {{current_stations}}
