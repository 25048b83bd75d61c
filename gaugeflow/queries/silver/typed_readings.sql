-- Every delivered reading with its typed columns, nothing removed.
SELECT
    * REPLACE (timezone('UTC', kafka_timestamp) AS kafka_timestamp),
    nullif(regexp_extract(station_uri, '[^/]*$'), '') AS station_id,
    CASE WHEN
        regexp_full_match(date_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:\d\d){2}(Z|[+-]\d\d:\d\d)')
        THEN timezone('UTC', try_cast(date_time AS TIMESTAMPTZ))
    END AS reading_datetime,
    level_value AS water_level
FROM reading_items
