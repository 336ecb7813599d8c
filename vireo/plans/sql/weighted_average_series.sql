-- Task-weighted cpu per job and bucket.
-- needs: time_bucket_average
WITH c AS (SELECT host, job, bucket, avg_value AS cpu FROM time_bucket_average WHERE metric = 'cpu_usage'),
t AS (SELECT host, job, bucket, avg_value AS tasks FROM time_bucket_average WHERE metric = 'active_tasks'),
p AS (SELECT coalesce(c.job, t.job) AS job, coalesce(c.bucket, t.bucket) AS bucket, cpu, tasks FROM c FULL JOIN t ON c.host = t.host AND c.job = t.job AND c.bucket = t.bucket)
SELECT job, bucket, CASE WHEN sum(tasks) FILTER (WHERE cpu IS NOT NULL AND tasks IS NOT NULL) <> 0 THEN
         sum(cpu * tasks) FILTER (WHERE cpu IS NOT NULL AND tasks IS NOT NULL) / sum(tasks) FILTER (WHERE cpu IS NOT NULL AND tasks IS NOT NULL) END AS weighted,
       count(*) FILTER (WHERE cpu IS NOT NULL AND tasks IS NOT NULL) AS n_hosts
FROM p GROUP BY ALL
