-- Counter rate with wrap-around.
-- needs: clean_points
WITH p AS (
  SELECT host, job, ts, value, lag(value) OVER w AS pv, epoch(ts) - epoch(lag(ts) OVER w) AS dt
  FROM clean_points WHERE metric = 'requests_total' AND value IS NOT NULL
  WINDOW w AS (PARTITION BY metric, host, job, le ORDER BY ts)
), r AS (SELECT host, job, ts, CASE WHEN value >= pv THEN (value - pv) / dt ELSE (1e12 - pv + value) / dt END AS rate FROM p WHERE pv IS NOT NULL)
SELECT host, job, ts, CASE WHEN rate > 1e6 THEN 0.0 ELSE rate END AS rate FROM r
