WITH states AS (
    SELECT station_id, timezone('UTC', kafka_timestamp) AS valid_from, struct_pack(
        latitude, longitude, station_name, river_name, town, easting, northing,
        typical_low := scale.typical_low, typical_high := scale.typical_high,
        max_on_record_value := scale.max_on_record
    ) AS state
    FROM {{valid_stations}}
    QUALIFY row_number() OVER (
        PARTITION BY station_id, kafka_timestamp
        ORDER BY kafka_topic DESC, kafka_partition DESC, kafka_offset DESC, item_pos DESC
    ) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY station_id ORDER BY valid_from)
)
SELECT
    station_id, valid_from,
    lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) AS valid_until,
    unnest(state)
FROM changes
