-- Cpu usage per active task against the mean of the job's hosts.
-- needs: fill_series_gaps
WITH c AS (SELECT host, job, bucket, avg_value AS cpu FROM fill_series_gaps WHERE metric = 'cpu_usage'),
t AS (SELECT host, job, bucket, avg_value AS tasks FROM fill_series_gaps WHERE metric = 'active_tasks'),
r AS (SELECT c.*, tasks, CASE WHEN tasks <> 0 THEN cpu / tasks END AS cpu_per_task FROM c LEFT JOIN t USING (host, job, bucket)),
m AS (SELECT job, bucket, avg(cpu_per_task) AS mean FROM r GROUP BY ALL)
SELECT host, job, bucket, cpu, tasks, cpu_per_task, cpu_per_task - mean AS above_job FROM r JOIN m USING (job, bucket)
