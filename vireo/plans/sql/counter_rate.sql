-- Trailing increase and rate of request counters, by brute force over window pairs.
-- needs: clean_points
WITH p AS (
  SELECT host, job, ts, value, lag(value) OVER w AS pv, lag(ts) OVER w AS pt
  FROM clean_points WHERE metric = 'requests_total' AND value IS NOT NULL
  WINDOW w AS (PARTITION BY metric, host, job, le ORDER BY ts)
)
SELECT a.host, a.job, a.ts,
       coalesce(sum(CASE WHEN b.pt > a.ts - INTERVAL 300 SECOND THEN CASE WHEN b.value >= b.pv THEN b.value - b.pv ELSE b.value END END), 0.0) AS increase,
       coalesce(sum(CASE WHEN b.pt > a.ts - INTERVAL 300 SECOND THEN CASE WHEN b.value >= b.pv THEN b.value - b.pv ELSE b.value END END), 0.0) / 300 AS rate,
       count(*) AS n_points
FROM p a JOIN p b ON a.host = b.host AND a.job = b.job AND b.ts > a.ts - INTERVAL 300 SECOND AND b.ts <= a.ts
GROUP BY a.host, a.job, a.ts
