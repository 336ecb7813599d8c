-- Trailing five-minute aggregates of cpu usage.
-- needs: clean_points
SELECT host, job, ts, avg(value) OVER w AS avg, min(value) OVER w AS min, max(value) OVER w AS max, sum(value) OVER w AS sum,
       count(value) OVER w AS count, stddev_pop(value) OVER w AS stddev
FROM clean_points WHERE metric = 'cpu_usage'
WINDOW w AS (PARTITION BY metric, host, job, le ORDER BY epoch_us(ts) RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW)
