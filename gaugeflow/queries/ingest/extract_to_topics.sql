WITH answers AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY request_id ORDER BY attempt, call_id)::INT AS turn,
        count(*) OVER (PARTITION BY request_id) AS turns
    FROM {{calls_with_topic}}
), deciding AS (
    SELECT * FROM answers
    WHERE http_status NOT IN (429, 500, 502, 503, 504) OR turn IN (4, turns)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY turn) = 1
)
SELECT
    request_id, call_id, turn AS attempts, topic,
    CASE
        WHEN topic IS NULL THEN 'UNROUTED'
        WHEN (http_status BETWEEN 200 AND 299 AND json_valid(response_body)) IS NOT TRUE
            THEN 'FAILED'
        WHEN len(json_keys(response_body)) = 0 THEN 'EMPTY'
        ELSE 'PUBLISHED'
    END AS outcome
FROM deciding
