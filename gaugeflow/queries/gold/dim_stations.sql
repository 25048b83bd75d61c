SELECT
    station_id AS station_key, station_id, station_name, latitude, longitude, river_name, town,
    coalesce(region_name, 'UNKNOWN') AS region,
    [
        kind FOR kind IN station_types
        IF kind IN ('SingleLevel', 'MultiTraceLevel', 'Coastal', 'Groundwater', 'Meteorological')
    ][1] AS station_type,
    CASE
        WHEN scale IS NULL THEN 'UNKNOWN'
        WHEN scale.max_on_record >= 3 * scale.typical_high THEN 'HIGH'
        WHEN scale.max_on_record >= 2 * scale.typical_high THEN 'MEDIUM'
        ELSE 'LOW'
    END AS flood_risk_category,
    scale.typical_low, scale.typical_high, scale.max_on_record AS max_on_record_value
FROM {{current_stations}}
LEFT JOIN catchment_regions USING (catchment_name)
