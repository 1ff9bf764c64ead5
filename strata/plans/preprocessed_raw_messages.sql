-- Accepted raw messages as batches: each record smoothed (alpha 0.7), shifted left with a trailing 0,
-- and its label coded alphabetically; one row per distinct accepted message, records in array order.
WITH RECURSIVE codes AS (
  SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT label FROM ppg_recordings WHERE label IS NOT NULL)
), msgs AS (
  SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, msg_key, value FROM raw_messages
), arr AS (
  SELECT *, json_valid(value) AS ok_json,
         CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' THEN json_array_length(value) END AS n
  FROM msgs
), e AS (
  SELECT topic_partition, msg_offset, i, json_extract(value, '$[' || i || ']') AS rec
  FROM arr, range(0, CAST(coalesce(n, 0) AS BIGINT)) t(i)
), judged AS (
  SELECT topic_partition, msg_offset,
    bool_and(coalesce(json_type(rec) = 'OBJECT', false)) AS all_objects,
    bool_and(json_type(rec) = 'OBJECT'
      AND len(list_filter(json_keys(rec), lambda k: NOT (regexp_full_match(k, '0|[1-9][0-9]{0,3}') AND TRY_CAST(k AS INTEGER) < 2000)
                                              AND k NOT IN ('Label', 'Unnamed: 0'))) = 0
      AND list_bool_and(list_transform(json_extract(rec, list_transform(range(2000), lambda k: '$."' || k || '"')),
                                       lambda x: x IS NOT NULL AND json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT')))) AS all_samples,
    bool_and(coalesce(json_type(rec, '$.Label') = 'VARCHAR' AND json_extract_string(rec, '$.Label') IN (SELECT label FROM codes), false)) AS all_labels
  FROM e GROUP BY topic_partition, msg_offset
), accepted AS (
  SELECT a.topic_partition, a.msg_offset, a.msg_key
  FROM arr a JOIN judged j USING (topic_partition, msg_offset)
  WHERE a.ok_json AND a.n > 0 AND j.all_objects AND j.all_samples AND j.all_labels
), recs AS (
  SELECT a.topic_partition, a.msg_offset, a.msg_key, e.i, c.code,
         list_transform(json_extract(e.rec, list_transform(range(2000), lambda k: '$."' || k || '"')),
                        lambda x: CAST(x AS DOUBLE)) AS samples
  FROM accepted a JOIN e USING (topic_partition, msg_offset)
  JOIN codes c ON c.label = json_extract_string(e.rec, '$.Label')
), r(topic_partition, msg_offset, i, t, y) AS (
  SELECT topic_partition, msg_offset, i, 1, samples[1] FROM recs
  UNION ALL
  SELECT r.topic_partition, r.msg_offset, r.i, r.t + 1, 0.7::DOUBLE * recs.samples[r.t + 1] + (1 - 0.7::DOUBLE) * r.y
  FROM r JOIN recs USING (topic_partition, msg_offset, i) WHERE r.t < len(recs.samples)
), smoothed AS (
  SELECT topic_partition, msg_offset, i, list_concat(list(y ORDER BY t)[2:], [0.0::DOUBLE]) AS x
  FROM r GROUP BY topic_partition, msg_offset, i
)
SELECT recs.topic_partition, recs.msg_offset, recs.msg_key,
       list(s.x ORDER BY recs.i) AS X_test, list(recs.code ORDER BY recs.i) AS y_test
FROM recs JOIN smoothed s USING (topic_partition, msg_offset, i)
GROUP BY recs.topic_partition, recs.msg_offset, recs.msg_key
