WITH series AS (
    SELECT
        station_id,
        coalesce(nullif(regexp_extract(measure_uri, '[^/]*$'), ''), 'UNKNOWN') AS measure_id,
        reading_datetime,
        water_level
    FROM {{valid_readings}}
    QUALIFY row_number() OVER (
        PARTITION BY station_id, measure_id, reading_datetime
        ORDER BY kafka_timestamp DESC, kafka_topic DESC, kafka_partition DESC, kafka_offset DESC,
            item_pos DESC
    ) = 1
), described AS (
    SELECT series.*, [
        entry FOR entry IN measure_list IF regexp_extract(entry.measure_uri, '[^/]*$') = measure_id
    ][1] AS declared
    FROM series
    LEFT JOIN {{current_stations}} USING (station_id)
)
SELECT
    * EXCLUDE declared,
    water_level
        - lag(water_level) OVER (PARTITION BY station_id, measure_id ORDER BY reading_datetime)
        AS level_change,
    declared IS NOT NULL AS is_declared,
    declared.period_seconds AS period_seconds,
    declared.unit_name AS unit_name
FROM described
