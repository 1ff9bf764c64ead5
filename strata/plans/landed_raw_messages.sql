-- The raw topic archived with each (topic_partition, msg_offset) exactly once.
SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, msg_key, msg_ts, value
FROM raw_messages
