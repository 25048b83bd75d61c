WITH deliveries AS (
    SELECT
        'readings' AS table_name,
        to_json([station_id, reading_datetime::VARCHAR]) AS key,
        to_json(water_level + 0) AS content,
        NULL AS changed,
        kafka_timestamp AS broker_time,
        (kafka_topic, kafka_partition, kafka_offset, item_pos) AS place,
        station_id IS NOT NULL AND reading_datetime IS NOT NULL AS has_key,
        (has_key AND water_level BETWEEN -10 AND 50) IS TRUE AS was_valid,
        -- File statistics leave NaN out, so DuckDB may skip a bound that only NaN exceeds.
        (has_key AND water_level BETWEEN -5 AND 100 AND NOT isnan(water_level)) IS TRUE AS is_valid
    FROM {{typed_readings}}
    UNION ALL
    SELECT
        'warnings',
        to_json(flood_id),
        to_json((
            severity, severity_level, description, ea_area_name, area_id, county, area_description,
            is_tidal, message_text, time_raised, time_message_changed
        )),
        time_message_changed,
        kafka_timestamp,
        (kafka_topic, kafka_partition, kafka_offset, item_pos),
        true,
        (severity IN ('Severe Flood Warning', 'Flood Warning', 'Flood Alert')) IS TRUE AS in_force,
        ((in_force OR severity = 'Stood Down') AND area_id IS NOT NULL) IS TRUE
    FROM {{typed_warnings}}
    UNION ALL BY NAME
    SELECT 'warnings' AS table_name, false AS was_valid, false AS is_valid
    FROM warning_items
    WHERE regexp_matches(warning_uri, '[^/]$') IS NOT TRUE
), keys AS (
    SELECT
        table_name,
        count(*) FILTER (NOT is_valid) AS quarantined,
        count(*) FILTER (is_valid AND NOT was_valid) AS released,
        count(*) FILTER (was_valid AND NOT is_valid) AS newly_quarantined,
        last(content ORDER BY changed NULLS FIRST, broker_time, place) FILTER (was_valid)
            AS earlier,
        last(content ORDER BY changed NULLS FIRST, broker_time, place) FILTER (is_valid) AS later
    FROM deliveries
    GROUP BY table_name, key
)
SELECT
    table_name,
    sum(quarantined)::BIGINT AS quarantined,
    sum(released)::BIGINT AS released,
    sum(newly_quarantined)::BIGINT AS newly_quarantined,
    count(later) FILTER (earlier IS NULL) AS inserted,
    count(*) FILTER (earlier <> later) AS updated,
    count(earlier) FILTER (later IS NULL) AS deleted,
    count(later) AS rows_out
FROM keys
GROUP BY table_name
