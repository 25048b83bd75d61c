-- The published envelopes, without the partition that each happened to get.
SELECT
    nullif(regexp_extract(warning_uri, '[^/]*$'), '') AS msg_key,
    strftime(timezone('UTC', kafka_timestamp), '%Y-%m-%dT%H:%M:%SZ') AS extraction_timestamp,
    'flood_api' AS source,
    'floods' AS api_endpoint,
    warning_uri, severity, flood_area.area_uri, message_text, time_raised
FROM (SELECT DISTINCT * FROM warning_items)
WHERE msg_key IS NOT NULL
