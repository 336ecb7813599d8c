-- Per-host cpu mean and memory maximum, merged.
-- needs: clean_points
WITH c AS (SELECT host, job, avg(value) AS cpu_avg FROM clean_points WHERE metric = 'cpu_usage' GROUP BY ALL),
m AS (SELECT host, job, max(value) AS mem_max FROM clean_points WHERE metric = 'mem_usage' GROUP BY ALL)
SELECT coalesce(c.host, m.host) AS host, coalesce(c.job, m.job) AS job, c.cpu_avg, m.mem_max FROM c FULL JOIN m ON c.host = m.host AND c.job = m.job
