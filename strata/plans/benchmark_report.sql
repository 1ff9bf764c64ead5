-- Box-plot statistics per benchmark variant, resource and stage (exact quartiles, Tukey whiskers).
WITH tagged AS (
  SELECT regexp_extract(log_file, 'bench_(single|multi)', 1) AS cluster,
         CASE WHEN log_file LIKE '%\_XXL%' ESCAPE '\' THEN 'XXL' ELSE 'base' END AS data_size,
         CASE WHEN log_file LIKE '%\_opt.csv' ESCAPE '\' THEN 'opt' ELSE 'default' END AS mode,
         resource, stage, value
  FROM run_measurements
  WHERE regexp_full_match(log_file, 'bench_(single|multi)(_XXL)?(_opt)?\.csv') AND value IS NOT NULL
), q AS (
  SELECT cluster, data_size, mode, resource, stage, count(*) AS n,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM tagged GROUP BY ALL
)
SELECT q.cluster, q.data_size, q.mode, q.resource, q.stage, q.n, q.q1, q.median, q.q3,
       min(t.value) FILTER (WHERE t.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(t.value) FILTER (WHERE t.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE t.value < q.q1 - 1.5 * (q.q3 - q.q1) OR t.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN tagged t USING (cluster, data_size, mode, resource, stage)
GROUP BY q.cluster, q.data_size, q.mode, q.resource, q.stage, q.n, q.q1, q.median, q.q3
