-- Series that each named filter selects.
WITH s AS (SELECT DISTINCT metric, host, job, le FROM metric_points)
SELECT 'mixed' AS filter, * FROM s WHERE job = 'gateway' OR regexp_matches(host, '-0[0-4]$') AND metric <> 'mem_usage'
UNION ALL SELECT 'excluded', * FROM s WHERE job <> 'gateway' AND NOT starts_with(metric, 'request')
UNION ALL SELECT 'bounds', * FROM s WHERE metric = 'request_latency_bucket' AND try_cast(le AS DOUBLE) > 0.1 AND try_cast(le AS DOUBLE) < 5
UNION ALL SELECT 'iwildcard', * FROM s WHERE host ILIKE 'worker-%-00'
UNION ALL SELECT 'iliteral_or', * FROM s WHERE lower(metric) IN ('cpu_usage', 'mem_usage')
UNION ALL SELECT 'not_literal_or', * FROM s WHERE job NOT IN ('gateway', 'model-server')
