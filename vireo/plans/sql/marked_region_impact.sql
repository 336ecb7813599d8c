-- Every point compared with the three spans of every region.
-- needs: annotation_regions, clean_points
WITH p AS (SELECT job, ts, value FROM clean_points WHERE metric = 'cpu_usage' AND value IS NOT NULL),
g AS (
  SELECT r.region_id, p.job, r.ts, r.ts_end,
    avg(value) FILTER (p.ts >= r.ts - INTERVAL 30 MINUTE AND p.ts < r.ts) AS before,
    avg(value) FILTER (p.ts >= r.ts AND p.ts <= r.ts_end) AS during,
    avg(value) FILTER (p.ts > r.ts_end AND p.ts <= r.ts_end + INTERVAL 30 MINUTE) AS after,
    count(*) FILTER (p.ts >= r.ts - INTERVAL 30 MINUTE AND p.ts < r.ts) AS n_before,
    count(*) FILTER (p.ts >= r.ts AND p.ts <= r.ts_end) AS n_during,
    count(*) FILTER (p.ts > r.ts_end AND p.ts <= r.ts_end + INTERVAL 30 MINUTE) AS n_after
  FROM annotation_regions r, p GROUP BY ALL)
SELECT *, CASE WHEN before <> 0 THEN 100 * (during - before) / before END AS change_percent FROM g
