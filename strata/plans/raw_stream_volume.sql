-- Raw topic volume per producer: rows, distinct messages, redeliveries, accepted messages and their records.
WITH labels AS (
  SELECT DISTINCT label FROM ppg_recordings WHERE label IS NOT NULL
), msgs AS (
  SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, msg_key, value FROM raw_messages
), recs AS (
  SELECT m.topic_partition, m.msg_offset, m.msg_key,
         json_valid(m.value) AS ok_json,
         CASE WHEN json_valid(m.value) THEN json_type(m.value) END AS jtype,
         CASE WHEN json_valid(m.value) AND json_type(m.value) = 'ARRAY' THEN json_array_length(m.value) END AS n,
         m.value
  FROM msgs m
), elems AS (
  SELECT r.topic_partition, r.msg_offset, e.i, json_extract(r.value, '$[' || e.i || ']') AS rec
  FROM recs r, range(0, CAST(coalesce(r.n, 0) AS BIGINT)) e(i)
), judged AS (
  SELECT topic_partition, msg_offset,
    bool_and(coalesce(json_type(rec) = 'OBJECT', false)) AS all_objects,
    bool_and(json_type(rec) = 'OBJECT'
      AND len(list_filter(json_keys(rec), lambda k: k NOT IN ('Label', 'Unnamed: 0'))) = 2000
      AND len(list_filter(json_keys(rec), lambda k: regexp_full_match(k, '0|[1-9][0-9]{0,3}') AND TRY_CAST(k AS INTEGER) < 2000)) = 2000
      AND len(list_filter(list_transform(json_keys(rec), lambda k: CASE WHEN k NOT IN ('Label', 'Unnamed: 0')
            THEN json_type(json_extract(rec, '$."' || k || '"')) END),
            lambda t: t IS NOT NULL AND t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) = 0) AS all_samples,
    bool_and(coalesce(json_type(rec, '$.Label') = 'VARCHAR' AND json_extract_string(rec, '$.Label') IN (SELECT label FROM labels), false)) AS all_labels
  FROM elems GROUP BY topic_partition, msg_offset
), accepted AS (
  SELECT r.topic_partition, r.msg_offset, r.msg_key, r.n
  FROM recs r JOIN judged j USING (topic_partition, msg_offset)
  WHERE r.ok_json AND r.jtype = 'ARRAY' AND r.n > 0 AND j.all_objects AND j.all_samples AND j.all_labels
), per_key AS (
  SELECT msg_key, count(*) AS n_rows, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts FROM raw_messages GROUP BY msg_key
)
SELECT p.msg_key, p.n_rows,
       (SELECT count(*) FROM msgs m WHERE m.msg_key = p.msg_key) AS n_messages,
       p.n_rows - (SELECT count(*) FROM msgs m WHERE m.msg_key = p.msg_key) AS n_redelivered,
       (SELECT count(*) FROM accepted a WHERE a.msg_key = p.msg_key) AS n_accepted,
       CAST(coalesce((SELECT sum(a.n) FROM accepted a WHERE a.msg_key = p.msg_key), 0) AS BIGINT) AS n_records,
       p.first_ts, p.last_ts
FROM per_key p
