-- Labels of the recordings coded by descending frequency (ties in text order).
WITH dict AS (
  SELECT label, count(*) AS n,
         CAST(row_number() OVER (ORDER BY count(*) DESC, label ASC) - 1 AS DOUBLE) AS code
  FROM ppg_recordings WHERE label IS NOT NULL GROUP BY label
)
SELECT label, n, code FROM dict
