-- Short-term movement of series, by brute force over the points of each window.
-- needs: clean_points
WITH p AS (
  SELECT metric, host, job, ts, value, lag(value) OVER w AS pv, lag(ts) OVER w AS pt
  FROM clean_points WHERE metric IN ('requests_total', 'active_tasks') AND value IS NOT NULL
  WINDOW w AS (PARTITION BY metric, host, job, le ORDER BY ts)
)
SELECT a.metric, a.host, a.job, a.ts,
       CASE WHEN count(*) > 1 THEN a.value - arg_min(b.value, b.ts) END AS delta,
       CASE WHEN count(*) > 1 THEN a.value - a.pv END AS idelta,
       CASE WHEN count(*) > 1 THEN (CASE WHEN a.value < a.pv THEN a.value ELSE a.value - a.pv END) / (epoch_us(a.ts) - epoch_us(a.pt)) * 1e6 END AS irate,
       count(*) FILTER (WHERE b.pt > a.ts - INTERVAL 300 SECOND AND b.value <> b.pv) AS changes,
       count(*) FILTER (WHERE b.pt > a.ts - INTERVAL 300 SECOND AND b.value < b.pv) AS resets
FROM p a JOIN p b ON a.metric = b.metric AND a.host = b.host AND a.job = b.job AND b.ts > a.ts - INTERVAL 300 SECOND AND b.ts <= a.ts
GROUP BY a.metric, a.host, a.job, a.ts, a.value, a.pv, a.pt
