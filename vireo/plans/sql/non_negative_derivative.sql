-- Per-second counter change, null on a fall.
-- needs: clean_points
WITH p AS (
  SELECT host, job, ts, value - lag(value) OVER w AS d, epoch(ts) - epoch(lag(ts) OVER w) AS dt
  FROM clean_points WHERE metric = 'requests_total' AND value IS NOT NULL
  WINDOW w AS (PARTITION BY metric, host, job, le ORDER BY ts)
)
SELECT host, job, ts, CASE WHEN d >= 0 THEN d END AS delta, CASE WHEN d >= 0 THEN d / dt END AS per_second, d <> 0 AS changed
FROM p WHERE d IS NOT NULL
