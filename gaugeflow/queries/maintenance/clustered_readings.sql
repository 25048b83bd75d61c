-- The rows of the Z-ordered fact, without the file that holds each.
SELECT station_key, reading_datetime, water_level, is_high_risk, risk_score FROM {{scored_readings}}
