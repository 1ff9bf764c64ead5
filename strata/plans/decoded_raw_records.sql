-- One row per record object of each distinct raw message that is a JSON array; samples by numeric key.
WITH msgs AS (
  SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, msg_key, value FROM raw_messages
), arr AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' THEN json_array_length(value) END AS n FROM msgs
), e AS (
  SELECT topic_partition, msg_offset, msg_key, i, json_extract(value, '$[' || i || ']') AS rec
  FROM arr, range(0, CAST(coalesce(n, 0) AS BIGINT)) t(i)
)
SELECT topic_partition, msg_offset, msg_key, CAST(i AS INTEGER) AS position,
  CASE WHEN json_type(rec, '$.Label') = 'VARCHAR' THEN json_extract_string(rec, '$.Label') END AS label,
  list_contains(json_keys(rec), 'Unnamed: 0') AS has_index,
  list_transform(json_extract(rec, list_transform(range(2000), lambda k: '$."' || k || '"')),
                 lambda x: CASE WHEN json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(x AS DOUBLE) END) AS samples
FROM e WHERE json_type(rec) = 'OBJECT'
