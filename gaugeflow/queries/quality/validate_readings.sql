WITH readings AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, reading_datetime) AS copy
    FROM {{typed_readings}}
)
SELECT
    count(*) AS record_count,
    100 * count(*) FILTER (station_id IS NULL) / count(*) AS station_id_null_pct,
    100 * count(*) FILTER (water_level IS NULL) / count(*) AS water_level_null_pct,
    100 * count(*) FILTER (reading_datetime IS NULL) / count(*) AS reading_datetime_null_pct,
    count(*) FILTER (copy = 2) AS duplicate_keys,
    count(*) FILTER (copy > 1) AS surplus_rows,
    count(*) FILTER (water_level NOT BETWEEN -10 AND 50) AS invalid_levels,
    (station_id_null_pct > 5)::INT + (water_level_null_pct > 5)::INT
        + (reading_datetime_null_pct > 5)::INT + (duplicate_keys > 0)::INT
        + (invalid_levels > 0)::INT AS warning_count
FROM readings
