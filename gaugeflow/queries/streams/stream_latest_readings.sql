SELECT * FROM {{stream_silver_readings}}
QUALIFY reading_datetime = max(reading_datetime) OVER (PARTITION BY station_id)
