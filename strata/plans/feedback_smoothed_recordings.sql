-- Every recording smoothed with y[i] = 0.3*x[i] + 0.7*y[i-1], labels coded by descending frequency.
WITH RECURSIVE p AS (
  SELECT recording_id, label, list_value(*COLUMNS('^s[0-9]{4}$')) AS samples FROM ppg_recordings
), d AS (
  SELECT DISTINCT ON (recording_id) recording_id, samples FROM p
  WHERE list_count(samples) = len(samples) AND len(samples) > 0
), r(recording_id, i, y) AS (
  SELECT recording_id, 1, samples[1] FROM d
  UNION ALL
  SELECT r.recording_id, r.i + 1, (1 - 0.7::DOUBLE) * d.samples[r.i + 1] + 0.7::DOUBLE * r.y
  FROM r JOIN d USING (recording_id) WHERE r.i < len(d.samples)
), s AS (
  SELECT recording_id, list(y ORDER BY i) AS y FROM r GROUP BY recording_id
), dict AS (
  SELECT label, count(*) AS n,
         CAST(row_number() OVER (ORDER BY count(*) DESC, label ASC) - 1 AS DOUBLE) AS code
  FROM ppg_recordings WHERE label IS NOT NULL GROUP BY label
)
SELECT p.recording_id, dict.code AS label_code, s.y AS smoothed
FROM p LEFT JOIN s USING (recording_id) LEFT JOIN dict USING (label)
