-- Ridge fits (penalty 1, intercept free) on +1/-1 class targets over each labelled recording's
-- (bump, ramp) distances; one row per fitted class (only the higher code when there are two classes).
WITH RECURSIVE p AS (
  SELECT recording_id, list_value(*COLUMNS('^s[0-9]{4}$')) AS samples FROM ppg_recordings
), d AS (
  SELECT DISTINCT ON (recording_id) recording_id, samples FROM p
), ok AS (
  SELECT recording_id, samples FROM d WHERE list_count(samples) = len(samples) AND len(samples) > 0
), r(recording_id, i, y) AS (
  SELECT recording_id, 1, samples[1] FROM ok
  UNION ALL
  SELECT r.recording_id, r.i + 1, 0.7::DOUBLE * ok.samples[r.i + 1] + (1 - 0.7::DOUBLE) * r.y
  FROM r JOIN ok USING (recording_id) WHERE r.i < len(ok.samples)
), s AS (
  SELECT recording_id, list_concat(list(y ORDER BY i)[2:], [0.0::DOUBLE]) AS z FROM r GROUP BY recording_id
), shapes AS (
  SELECT 'bump' AS shape, list_transform(range(64), lambda j: sin(pi() * j / 63)) AS raw
  UNION ALL
  SELECT 'ramp' AS shape, list_transform(range(32), lambda j: CAST(j AS DOUBLE)) AS raw
), ns AS (
  SELECT shape, len(raw) AS l, list_avg(raw) AS mu, sqrt(list_var_pop(raw)) AS sd, raw FROM shapes
), nshape AS (
  SELECT shape, l, list_transform(raw, lambda x: (x - mu) / sd) AS sv FROM ns
), win AS (
  SELECT s.recording_id, n.shape, n.l, n.sv, s.z[w + 1 : w + n.l] AS wv
  FROM s, nshape n, range(0, CAST(len(s.z) - n.l + 1 AS BIGINT)) t(w)
), wstat AS (
  SELECT *, list_avg(wv) AS wmu, sqrt(list_var_pop(wv)) AS wsd FROM win
), wd AS (
  SELECT recording_id, shape,
         list_sum(list_transform(range(l), lambda j:
           pow(sv[j + 1] - CASE WHEN wsd = 0 THEN 0 ELSE (wv[j + 1] - wmu) / wsd END, 2))) / l AS dist
  FROM wstat
), best AS (
  SELECT recording_id, shape, min(dist) AS distance FROM wd GROUP BY recording_id, shape
), distances AS (
  SELECT d.recording_id, n.shape, b.distance
FROM d CROSS JOIN nshape n LEFT JOIN best b ON b.recording_id = d.recording_id AND b.shape = n.shape
), labelled AS (
  SELECT DISTINCT ON (recording_id) recording_id, label FROM ppg_recordings WHERE label IS NOT NULL
), codes AS (
  SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT label FROM ppg_recordings WHERE label IS NOT NULL)
), xy AS (
  SELECT l.recording_id, c.code,
         max(d.distance) FILTER (WHERE d.shape = 'bump') AS bump,
         max(d.distance) FILTER (WHERE d.shape = 'ramp') AS ramp
  FROM labelled l JOIN codes c USING (label) JOIN distances d USING (recording_id)
  GROUP BY l.recording_id, c.code
), rows_ AS (
  SELECT * FROM xy WHERE bump IS NOT NULL AND ramp IS NOT NULL
), classes AS (
  SELECT DISTINCT code FROM rows_
), fitted AS (
  SELECT code FROM classes
  WHERE (SELECT count(*) FROM classes) <> 2 OR code = (SELECT max(code) FROM classes)
), means AS (
  SELECT avg(bump) AS mb, avg(ramp) AS mr FROM rows_
), sums AS (
  SELECT f.code,
         avg(CASE WHEN r.code = f.code THEN 1.0 ELSE -1.0 END) AS mt,
         sum((r.bump - m.mb) * (r.bump - m.mb)) AS sbb,
         sum((r.ramp - m.mr) * (r.ramp - m.mr)) AS srr,
         sum((r.bump - m.mb) * (r.ramp - m.mr)) AS sbr,
         sum((r.bump - m.mb) * CASE WHEN r.code = f.code THEN 1.0 ELSE -1.0 END) AS sbt,
         sum((r.ramp - m.mr) * CASE WHEN r.code = f.code THEN 1.0 ELSE -1.0 END) AS srt,
         any_value(m.mb) AS mb, any_value(m.mr) AS mr
  FROM fitted f, rows_ r, means m
  GROUP BY f.code
), solved AS (
  SELECT code, mt, mb, mr,
         ((srr + 1.0) * sbt - sbr * srt) / ((sbb + 1.0) * (srr + 1.0) - sbr * sbr) AS w_bump,
         ((sbb + 1.0) * srt - sbr * sbt) / ((sbb + 1.0) * (srr + 1.0) - sbr * sbr) AS w_ramp
  FROM sums
)
SELECT code, mt - w_bump * mb - w_ramp * mr AS intercept, w_bump, w_ramp FROM solved
