-- Trapezoid area of active-task series.
-- needs: clean_points
WITH p AS (
  SELECT host, job, (value + lag(value) OVER w) / 2 * (epoch(ts) - epoch(lag(ts) OVER w)) AS a
  FROM clean_points WHERE metric = 'active_tasks' AND value IS NOT NULL
  WINDOW w AS (PARTITION BY metric, host, job, le ORDER BY ts)
)
SELECT host, job, coalesce(sum(a), 0.0) AS area FROM p GROUP BY ALL
