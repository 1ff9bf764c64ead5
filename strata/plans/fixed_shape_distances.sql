-- Least mean squared distance between each z-normalized fixed shape (bump: sin(pi*j/63), j < 64; ramp: j, j < 32)
-- and every z-normalized window of each distinct recording's smoothed, left-shifted series.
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
)
SELECT d.recording_id, n.shape, b.distance
FROM d CROSS JOIN nshape n LEFT JOIN best b ON b.recording_id = d.recording_id AND b.shape = n.shape
