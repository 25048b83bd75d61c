-- Every message with its payload as text, and as JSON where it is valid.
SELECT
    *,
    timezone('UTC', broker_time) AS utc_time,
    decode(payload) AS payload_text,
    CASE WHEN json_valid(decode(payload)) THEN decode(payload) END::JSON AS document
FROM topic_messages
