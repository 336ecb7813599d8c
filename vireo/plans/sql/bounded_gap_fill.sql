-- Short null runs filled by last value or linearly.
-- needs: fill_previous_linear, fill_series_gaps
WITH g AS (SELECT f.host, f.job, f.bucket, f.avg_value, l.prev_value, l.linear_value,
                  count(f.avg_value) OVER (PARTITION BY f.metric, f.host, f.job, f.le ORDER BY f.bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run, f.metric, f.le
           FROM fill_series_gaps f JOIN fill_previous_linear l ON f.metric = l.metric AND f.host = l.host AND f.job = l.job AND f.le IS NOT DISTINCT FROM l.le AND f.bucket = l.bucket
           WHERE f.metric = 'cpu_usage'),
r AS (SELECT *, count(*) FILTER (WHERE avg_value IS NULL) OVER (PARTITION BY metric, host, job, le, run) AS run_len FROM g)
SELECT host, job, bucket,
       CASE WHEN avg_value IS NOT NULL THEN avg_value WHEN run_len <= 3 THEN prev_value END AS keep_last,
       CASE WHEN avg_value IS NOT NULL THEN avg_value WHEN run_len <= 3 THEN linear_value END AS interpolated
FROM r
