-- The reading fact, without the time at which the job ran.
SELECT
    station_key,
    strftime(reading_datetime, '%Y%m%d')::INT AS time_key,
    water_level,
    reading_datetime,
    ((water_level > typical_high) IS TRUE)::INT AS is_high_risk,
    ((water_level < typical_low) IS TRUE)::INT AS is_low_risk,
    CASE WHEN typical_low IS NOT NULL THEN least(100, greatest(
        0, 100 * (water_level - typical_low) / (max_on_record_value - typical_low)
    )) END AS risk_score,
    year,
    month
FROM {{silver_readings}}
JOIN {{dim_stations}} USING (station_id)
