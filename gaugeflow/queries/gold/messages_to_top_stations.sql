WITH reading_items AS {{message_reading_items}},
station_items AS {{message_station_items}}
SELECT * FROM {{top_stations}}
