WITH versions AS (
    SELECT
        flood_id, severity, time_message_changed AS changed,
        list_position(['Severe Flood Warning', 'Flood Warning', 'Flood Alert'], severity) AS place
    FROM {{typed_warnings}}
    WHERE time_message_changed IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY flood_id, time_message_changed
        ORDER BY kafka_timestamp DESC, kafka_topic DESC, kafka_partition DESC, kafka_offset DESC,
            item_pos DESC
    ) = 1
), marked AS (
    SELECT *, changed > max(changed) FILTER (place > 0) OVER (PARTITION BY flood_id) AS is_over
    FROM versions
)
SELECT
    flood_id,
    count(*) AS version_count,
    min(changed) FILTER (place IS NOT NULL) AS started_at,
    first(severity ORDER BY changed) FILTER (place IS NOT NULL) AS first_severity,
    first(severity ORDER BY place NULLS LAST) AS worst_severity,
    epoch(first(changed ORDER BY place NULLS LAST, changed) - started_at) / 3600 AS hours_to_worst,
    min(changed) FILTER (is_over) AS ended_at,
    first(if(severity = 'Stood Down', 'STOOD_DOWN', 'UNKNOWN_SEVERITY') ORDER BY changed)
        FILTER (is_over) AS end_reason
FROM marked
GROUP BY flood_id
HAVING count(place) > 0
