-- Each distinct recording smoothed (alpha 0.7) and shifted left one step, ending in 0.
WITH RECURSIVE p AS (
  SELECT recording_id, label, list_value(*COLUMNS('^s[0-9]{4}$')) AS samples FROM ppg_recordings
), d AS (
  SELECT DISTINCT ON (recording_id) recording_id, samples FROM p
  WHERE list_count(samples) = len(samples) AND len(samples) > 0
), r(recording_id, i, y) AS (
  SELECT recording_id, 1, samples[1] FROM d
  UNION ALL
  SELECT r.recording_id, r.i + 1, 0.7::DOUBLE * d.samples[r.i + 1] + (1 - 0.7::DOUBLE) * r.y
  FROM r JOIN d USING (recording_id) WHERE r.i < len(d.samples)
), s AS (
  SELECT recording_id, list(y ORDER BY i) AS y FROM r GROUP BY recording_id
)
SELECT DISTINCT ON (p.recording_id) p.recording_id,
       CASE WHEN len(p.samples) = 0 THEN p.samples
            WHEN s.y IS NULL THEN NULL
            ELSE list_concat(s.y[2:], [0.0::DOUBLE]) END AS smoothed_shifted
FROM p LEFT JOIN s USING (recording_id)
