SELECT count(*) AS total_stations FROM {{current_stations}}
