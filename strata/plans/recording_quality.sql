-- Per label text: rows, distinct recordings, repeats, recordings cut short and the fewest samples present.
WITH p AS (
  SELECT recording_id, label, list_value(*COLUMNS('^s[0-9]{4}$')) AS samples FROM ppg_recordings
), per_id AS (
  SELECT label, recording_id, count(*) AS rows_, min(list_count(samples)) AS present, max(len(samples)) AS n
  FROM p GROUP BY label, recording_id
)
SELECT label, CAST(sum(rows_) AS BIGINT) AS n_rows, count(*) AS n_recordings,
       CAST(sum(rows_) - count(*) AS BIGINT) AS n_repeated,
       count(*) FILTER (WHERE present < n) AS n_cut_short,
       CAST(min(present) AS INTEGER) AS min_samples
FROM per_id GROUP BY label
