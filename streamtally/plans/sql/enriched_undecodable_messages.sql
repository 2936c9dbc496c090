-- Enriched messages that are not one valid JSON object.
SELECT msg_offset, topic_partition, ts, value FROM enriched_messages
WHERE value IS NULL OR NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT'
