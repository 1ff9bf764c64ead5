-- Per benchmark variant (cluster, data size, mode): log lines, non-null values, distinct
-- (resource, stage) groups, and how many groups other variants have that this one lacks.
WITH matched AS (
  SELECT regexp_extract(log_file, 'bench_(single|multi)', 1) AS cluster,
         CASE WHEN log_file LIKE '%\_XXL%' ESCAPE '\' THEN 'XXL' ELSE 'base' END AS data_size,
         CASE WHEN log_file LIKE '%\_opt.csv' ESCAPE '\' THEN 'opt' ELSE 'default' END AS mode,
         resource, stage, value
  FROM run_measurements
  WHERE regexp_full_match(log_file, 'bench_(single|multi)(_XXL)?(_opt)?\.csv')
),
groups AS (SELECT DISTINCT cluster, data_size, mode, resource, stage FROM matched),
all_groups AS (SELECT count(*) AS n FROM (SELECT DISTINCT resource, stage FROM groups))
SELECT m.cluster, m.data_size, m.mode,
       count(*) AS n_lines,
       count(m.value) AS n_values,
       (SELECT count(*) FROM groups g
         WHERE g.cluster = m.cluster AND g.data_size = m.data_size AND g.mode = m.mode) AS n_groups,
       (SELECT n FROM all_groups) - (SELECT count(*) FROM groups g
         WHERE g.cluster = m.cluster AND g.data_size = m.data_size AND g.mode = m.mode) AS n_missing_groups
FROM matched m
GROUP BY m.cluster, m.data_size, m.mode
