-- The latest delivery of each flood area, with its boundary.
SELECT
    area_id, county, description,
    trim(upper(replace(river_name, 'ß', 'SS')), ' ') AS river_name,
    lat AS latitude, lon AS longitude, boundary
FROM (SELECT *, regexp_extract(area_uri, '[^/]*$') AS area_id FROM area_items)
WHERE area_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY area_id
    ORDER BY kafka_timestamp DESC, kafka_topic DESC, kafka_partition DESC, kafka_offset DESC,
        item_pos DESC
) = 1
