-- Each (log_file, resource, stage)'s values in line order, nulls kept.
SELECT log_file, resource, stage, CAST(count(*) AS BIGINT) AS n,
       list(value ORDER BY line_no) AS "values"
FROM run_measurements
GROUP BY log_file, resource, stage
