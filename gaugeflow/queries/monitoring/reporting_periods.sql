-- The shortest reporting period that each station declares.
SELECT station_id, list_min([measure.period_seconds FOR measure IN measure_list]) AS period_seconds
FROM {{current_stations}}
WHERE period_seconds > 0
