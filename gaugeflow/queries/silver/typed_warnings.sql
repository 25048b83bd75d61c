-- Every delivery of a warning that has an id, flattened.
WITH parsed AS (
    SELECT *, [
        CASE WHEN
            regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:\d\d){2}(Z|[+-]\d\d:\d\d)')
            THEN timezone('UTC', try_cast(text AS TIMESTAMPTZ))
        END
        FOR text IN [time_raised, time_message_changed]
    ] AS instants
    FROM warning_items
)
SELECT
    * REPLACE (
        timezone('UTC', kafka_timestamp) AS kafka_timestamp,
        instants[1] AS time_raised,
        instants[2] AS time_message_changed
    ),
    nullif(regexp_extract(warning_uri, '[^/]*$'), '') AS flood_id,
    nullif(regexp_extract(flood_area.area_uri, '[^/]*$'), '') AS area_id,
    flood_area.county,
    flood_area.description AS area_description
FROM parsed
WHERE regexp_matches(warning_uri, '[^/]$')
