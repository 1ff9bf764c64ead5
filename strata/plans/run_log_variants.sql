-- Benchmark log lines tagged with the cluster, data size and mode their file name encodes.
SELECT log_file, line_no,
  CASE WHEN regexp_full_match(log_file, 'bench_(single|multi)(_XXL)?(_opt)?\.csv')
       THEN regexp_extract(log_file, 'bench_(single|multi)', 1) END AS cluster,
  CASE WHEN regexp_full_match(log_file, 'bench_(single|multi)(_XXL)?(_opt)?\.csv')
       THEN CASE WHEN log_file LIKE '%\_XXL%' ESCAPE '\' THEN 'XXL' ELSE 'base' END END AS data_size,
  CASE WHEN regexp_full_match(log_file, 'bench_(single|multi)(_XXL)?(_opt)?\.csv')
       THEN CASE WHEN log_file LIKE '%\_opt.csv' ESCAPE '\' THEN 'opt' ELSE 'default' END END AS mode,
  resource, stage, value
FROM run_measurements
