-- Hourly extended aggregates of active-task series.
-- needs: clean_points
WITH v AS (SELECT host, job, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS bucket, ts, value FROM clean_points WHERE metric = 'active_tasks' AND value IS NOT NULL),
m AS (SELECT host, job, bucket, value, count(*) AS c FROM v GROUP BY ALL),
mo AS (SELECT host, job, bucket, arg_min(value, (-c, value)) AS mode FROM m GROUP BY ALL)
SELECT v.host, v.job, v.bucket, any_value(mo.mode) AS mode, max(value) - min(value) AS spread, count(DISTINCT value) AS n_distinct,
       quantile_disc(value, 0.9) AS p90, stddev_samp(value) AS stddev, arg_min(value, ts) AS first, arg_max(value, ts) AS last
FROM v JOIN mo USING (host, job, bucket) GROUP BY ALL
