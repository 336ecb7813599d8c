-- Per-workflow attempt statistics.
WITH t AS (SELECT DISTINCT * FROM task_runs),
d AS (SELECT dag_id, avg(epoch(start_date) - (epoch(execution_date) + 86400)) AS mean_delay_sec FROM t WHERE try_number = 1 AND start_date IS NOT NULL GROUP BY 1)
SELECT t.dag_id, count(DISTINCT (task_id, execution_date)) AS n_instances,
       count(*) FILTER (WHERE state = 'success') AS n_success, count(*) FILTER (WHERE state = 'failed') AS n_failed,
       count(*) FILTER (WHERE state = 'up_for_retry') AS n_retry, count(*) FILTER (WHERE state = 'skipped') AS n_skipped,
       count(*) FILTER (WHERE state = 'running') AS n_running, count(*) FILTER (WHERE state IS NULL) AS n_unknown,
       sum(duration) FILTER (WHERE state = 'success') AS success_duration, sum(duration) AS total_duration,
       max(try_number) AS max_try, any_value(d.mean_delay_sec) AS mean_delay_sec
FROM t LEFT JOIN d ON t.dag_id = d.dag_id GROUP BY t.dag_id
