-- One row per (topic_partition, msg_offset) of the raw topic.
SELECT DISTINCT ON (topic_partition, msg_offset) msg_offset, topic_partition, ingest_ts, ts, value
FROM access_messages
