-- Distinct labels of the recordings coded by code-point order.
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT label FROM ppg_recordings WHERE label IS NOT NULL)
