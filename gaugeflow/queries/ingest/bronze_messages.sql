-- The messages of the five topics.
SELECT * FROM {{message_texts}}
WHERE topic IN ('stations', 'water-levels', 'historical-readings', 'flood-warnings', 'flood-areas')
