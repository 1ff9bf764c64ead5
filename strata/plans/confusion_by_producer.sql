-- Confusion counts per producer over every pair of classes (0, 1 and all codes seen), zeros included.
WITH msgs AS (
  SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, msg_key, value
  FROM result_messages
), shaped AS (
  SELECT topic_partition, msg_offset, msg_key, value,
         json_valid(value) AS is_json,
         CASE WHEN json_valid(value) THEN json_type(value) END AS jtype
  FROM msgs
), fields AS (
  SELECT *,
    CASE WHEN jtype = 'OBJECT' THEN json_extract(value, '$.y_test') END AS jt,
    CASE WHEN jtype = 'OBJECT' THEN json_extract(value, '$.y_pred') END AS jp
  FROM shaped
), typed AS (
  SELECT *,
    jt IS NOT NULL AND json_type(jt) <> 'NULL' AS t_present,
    jp IS NOT NULL AND json_type(jp) <> 'NULL' AS p_present,
    jt IS NOT NULL AND json_type(jt) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(jt, '$[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(x, '$') AS INTEGER) IS NOT NULL)), true) AS t_ok,
    jp IS NOT NULL AND json_type(jp) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(jp, '$[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(x, '$') AS INTEGER) IS NOT NULL)), true) AS p_ok
  FROM fields
), judged AS (
  SELECT topic_partition, msg_offset, msg_key,
    CASE WHEN NOT is_json THEN 'not_json'
         WHEN jtype <> 'OBJECT' THEN 'not_object'
         WHEN json_keys(value) = [] THEN 'empty'
         WHEN NOT t_present OR NOT p_present THEN 'missing_field'
         WHEN NOT t_ok OR NOT p_ok THEN 'bad_type'
         WHEN json_array_length(jt) <> json_array_length(jp) THEN 'length_mismatch'
         WHEN json_array_length(jt) = 0 THEN 'empty_arrays'
    END AS reason,
    CASE WHEN t_ok THEN CAST(jt AS INTEGER[]) END AS y_test,
    CASE WHEN p_ok THEN CAST(jp AS INTEGER[]) END AS y_pred
  FROM typed
), valid AS (
  SELECT topic_partition, msg_offset, msg_key, y_test, y_pred FROM judged WHERE reason IS NULL
), pos AS (
  SELECT topic_partition, msg_offset, msg_key, CAST(i - 1 AS INTEGER) AS position,
         y_test[i] AS true_code, y_pred[i] AS pred_code
  FROM valid, range(1, len(y_test) + 1) r(i)
), classes AS (
  SELECT 0 AS c UNION SELECT 1 UNION SELECT true_code FROM pos UNION SELECT pred_code FROM pos
), producers AS (SELECT DISTINCT msg_key FROM valid)
SELECT p.msg_key, t.c AS true_code, q.c AS pred_code,
       CAST((SELECT count(*) FROM pos x WHERE x.msg_key = p.msg_key AND x.true_code = t.c AND x.pred_code = q.c) AS BIGINT) AS n
FROM producers p, classes t, classes q
