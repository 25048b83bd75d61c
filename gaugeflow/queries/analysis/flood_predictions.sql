WITH RECURSIVE hourly AS (
    SELECT
        station_id,
        date_trunc('hour', reading_datetime) AS hour,
        arg_max(water_level, reading_datetime) AS level
    FROM {{silver_readings}}
    GROUP BY ALL
), fits AS (
    SELECT
        x.station_id,
        regr_intercept(y.level, x.level) AS intercept,
        regr_slope(y.level, x.level) AS slope,
        count(*) AS training_pairs
    FROM hourly AS x
    JOIN hourly AS y ON y.station_id = x.station_id AND y.hour = x.hour + INTERVAL 1 HOUR
    GROUP BY x.station_id
    HAVING training_pairs >= 24 AND min(x.level) < max(x.level)
), steps (station_id, hours_ahead, forecast_hour, predicted_level) AS (
    SELECT station_id, 0, max(hour), arg_max(level, hour) FROM hourly GROUP BY station_id
    UNION ALL
    SELECT
        station_id, hours_ahead + 1, forecast_hour + INTERVAL 1 HOUR,
        intercept + slope * predicted_level
    FROM steps
    JOIN fits USING (station_id)
    WHERE hours_ahead < 6
)
SELECT steps.*, training_pairs FROM steps JOIN fits USING (station_id) WHERE hours_ahead > 0
