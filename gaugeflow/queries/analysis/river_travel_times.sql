WITH hourly AS (
    SELECT
        river_name, station_id, date_trunc('hour', reading_datetime) AS hour,
        arg_max(water_level, reading_datetime) AS level
    FROM {{silver_readings}}
    JOIN {{clean_stations}} USING (station_id)
    WHERE river_name <> ''
    GROUP BY ALL
), delayed AS (
    SELECT *, unnest(range(-12, 13))::INT AS lag_hours FROM hourly
), lags AS (
    SELECT
        a.station_id AS station_a, b.station_id AS station_b, a.river_name, lag_hours,
        corr(a.level, b.level) AS correlation, count(*) AS matched_hours
    FROM delayed AS a
    JOIN hourly AS b
        ON a.river_name = b.river_name AND a.hour + to_hours(lag_hours) = b.hour
            AND a.station_id < b.station_id
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(a.level) < max(a.level) AND min(b.level) < max(b.level)
)
SELECT * FROM lags
QUALIFY row_number() OVER (
    PARTITION BY station_a, station_b
    ORDER BY round(correlation, 9) DESC, abs(lag_hours), lag_hours DESC
) = 1
