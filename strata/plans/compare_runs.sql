-- Default against optimized median per cluster, data size, resource and stage, paired on keys.
WITH tagged AS (
  SELECT regexp_extract(log_file, 'bench_(single|multi)', 1) AS cluster,
         CASE WHEN log_file LIKE '%\_XXL%' ESCAPE '\' THEN 'XXL' ELSE 'base' END AS data_size,
         CASE WHEN log_file LIKE '%\_opt.csv' ESCAPE '\' THEN 'opt' ELSE 'default' END AS mode,
         resource, stage, value
  FROM run_measurements
  WHERE regexp_full_match(log_file, 'bench_(single|multi)(_XXL)?(_opt)?\.csv')
)
SELECT cluster, data_size, resource, stage,
       count(value) FILTER (WHERE mode = 'default') AS n_default,
       count(value) FILTER (WHERE mode = 'opt') AS n_opt,
       median(value) FILTER (WHERE mode = 'default') AS median_default,
       median(value) FILTER (WHERE mode = 'opt') AS median_opt
FROM tagged GROUP BY ALL
