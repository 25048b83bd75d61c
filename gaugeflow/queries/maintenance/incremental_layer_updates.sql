-- However many runs it takes, the result is that of one build from all the messages.
WITH reading_items AS {{message_reading_items}},
station_items AS {{message_station_items}}
SELECT * FROM {{silver_to_gold}}
