-- Moving stats over each point and the four before it, plus the running total.
-- needs: clean_points
SELECT host, job, ts, avg(value) OVER w AS moving_avg, median(value) OVER w AS moving_median, min(value) OVER w AS moving_min,
       max(value) OVER w AS moving_max, sum(value) OVER w AS moving_sum,
       sum(value) OVER (PARTITION BY metric, host, job, le ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_sum
FROM clean_points WHERE metric = 'active_tasks'
WINDOW w AS (PARTITION BY metric, host, job, le ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
