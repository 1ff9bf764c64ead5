-- Distinct raw messages the stream cannot preprocess, with the first reason that applies.
WITH labels AS (
  SELECT DISTINCT label FROM ppg_recordings WHERE label IS NOT NULL
), msgs AS (
  SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, msg_key, value FROM raw_messages
), arr AS (
  SELECT *, json_valid(value) AS ok_json,
         CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' THEN json_array_length(value) END AS n
  FROM msgs
), e AS (
  SELECT topic_partition, msg_offset, json_extract(value, '$[' || i || ']') AS rec
  FROM arr, range(0, CAST(coalesce(n, 0) AS BIGINT)) t(i)
), judged AS (
  SELECT topic_partition, msg_offset,
    bool_and(coalesce(json_type(rec) = 'OBJECT', false)) AS all_objects,
    bool_and(json_type(rec) = 'OBJECT'
      AND len(list_filter(json_keys(rec), lambda k: NOT (regexp_full_match(k, '0|[1-9][0-9]{0,3}') AND TRY_CAST(k AS INTEGER) < 2000)
                                              AND k NOT IN ('Label', 'Unnamed: 0'))) = 0
      AND list_bool_and(list_transform(json_extract(rec, list_transform(range(2000), lambda k: '$."' || k || '"')),
                                       lambda x: x IS NOT NULL AND json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT')))) AS all_samples,
    bool_and(coalesce(json_type(rec, '$.Label') = 'VARCHAR' AND json_extract_string(rec, '$.Label') IN (SELECT label FROM labels), false)) AS all_labels
  FROM e GROUP BY topic_partition, msg_offset
), reasons AS (
  SELECT a.topic_partition, a.msg_offset, a.msg_key,
    CASE WHEN NOT a.ok_json THEN 'not_json'
         WHEN a.n IS NULL OR a.n = 0 OR NOT j.all_objects THEN 'not_records'
         WHEN NOT j.all_samples THEN 'bad_samples'
         WHEN NOT j.all_labels THEN 'unknown_label'
    END AS reason
  FROM arr a LEFT JOIN judged j USING (topic_partition, msg_offset)
)
SELECT topic_partition, msg_offset, msg_key, reason FROM reasons WHERE reason IS NOT NULL
