-- Workflow tasks still to be run or rerun.
WITH t AS (SELECT DISTINCT dag_id, execution_date, task_id, try_number, state FROM task_runs),
slots AS (SELECT dag_id, unnest(generate_series(min(execution_date), max(execution_date), INTERVAL 24 HOUR)) AS execution_date FROM t GROUP BY dag_id
          UNION SELECT dag_id, execution_date FROM t),
tasks AS (SELECT DISTINCT dag_id, task_id FROM t),
latest AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY dag_id, execution_date, task_id ORDER BY try_number DESC) = 1)
SELECT dag_id, execution_date, task_id, CASE WHEN try_number IS NULL THEN 'missing' ELSE coalesce(state, 'unknown') END AS reason,
       coalesce(try_number, 0) AS tries, NOT EXISTS (FROM t WHERE t.dag_id = slots.dag_id AND t.execution_date = slots.execution_date) AS whole_run
FROM slots JOIN tasks USING (dag_id) LEFT JOIN latest USING (dag_id, execution_date, task_id)
WHERE try_number IS NULL OR state IS NULL OR state NOT IN ('success', 'skipped', 'running')
