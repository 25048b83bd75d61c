-- What the progress metrics of a healthy ingest add up to.
SELECT topic, count(msg_offset) AS rows_processed, false AS has_failed
FROM (
    VALUES ('stations'), ('water-levels'), ('historical-readings'), ('flood-warnings'),
        ('flood-areas')
) AS topics (topic)
LEFT JOIN topic_messages USING (topic)
GROUP BY topic
