-- Every level of each station in order, which bounds the estimated percentiles.
SELECT station_id, list_sort(list(water_level)) AS levels FROM {{silver_readings}} GROUP BY ALL
