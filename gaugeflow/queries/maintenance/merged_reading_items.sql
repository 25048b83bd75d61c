-- The landed readings together with those still in the messages.
SELECT * FROM reading_items UNION ALL BY NAME SELECT * FROM {{message_reading_items}}
