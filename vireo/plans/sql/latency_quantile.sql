-- 95th percentile estimate from cumulative buckets (all six bounds non-null).
-- needs: clean_points
WITH p AS (SELECT host, job, ts, value AS c, CASE WHEN le = '+Inf' THEN 'Infinity'::DOUBLE ELSE try_cast(le AS DOUBLE) END AS b FROM clean_points WHERE metric = 'request_latency_bucket' AND le IS NOT NULL),
g AS (SELECT host, job, ts FROM p GROUP BY ALL HAVING count(c) = 6 AND count(*) = 6),
x AS (SELECT p.*, lag(b) OVER w AS pb, lag(c) OVER w AS pc, max(CASE WHEN b = 'Infinity'::DOUBLE THEN c END) OVER (PARTITION BY p.host, p.job, p.ts) AS total,
             max(CASE WHEN b <> 'Infinity'::DOUBLE THEN b END) OVER (PARTITION BY p.host, p.job, p.ts) AS maxfinite
      FROM p JOIN g USING (host, job, ts) WINDOW w AS (PARTITION BY p.host, p.job, p.ts ORDER BY p.b)),
f AS (SELECT host, job, ts, arg_min((b, coalesce(pb, 0.0), c, coalesce(pc, 0.0), total, maxfinite), b) FILTER (WHERE c >= 0.95 * total) AS s, any_value(total) AS total FROM x GROUP BY ALL)
SELECT host, job, ts,
  CASE WHEN total = 0 THEN NULL WHEN s[1] = 'Infinity'::DOUBLE THEN s[6] WHEN s[3] = s[4] THEN s[1]
       ELSE s[2] + (s[1] - s[2]) * (0.95 * total - s[4]) / (s[3] - s[4]) END AS quantile
FROM f
