-- Every valid delivery of a station, cleaned. DuckDB does not expand the sharp s by itself.
SELECT
    * REPLACE (
        trim(upper(replace(river_name, 'ß', 'SS')), ' ') AS river_name,
        trim(upper(replace(town, 'ß', 'SS')), ' ') AS town,
        coalesce(try_cast(trunc(try_cast(easting AS DOUBLE)) AS INT), 0) AS easting,
        coalesce(try_cast(trunc(try_cast(northing AS DOUBLE)) AS INT), 0) AS northing
    ),
    nullif(regexp_extract(station_uri, '[^/]*$'), '') AS station_id,
    trim(upper(replace(station_label, 'ß', 'SS')), ' ') AS station_name,
    lat AS latitude,
    lon AS longitude,
    [regexp_extract(uri, '[^/]*$') FOR uri IN type_uris] AS station_types,
    CASE
        WHEN isfinite(stage_scale.typical_low) AND isfinite(stage_scale.typical_high)
            AND isfinite(stage_scale.max_on_record)
            AND stage_scale.max_on_record > stage_scale.typical_low
        THEN stage_scale
    END AS scale
FROM station_items
WHERE regexp_matches(station_uri, '[^/]$') AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
