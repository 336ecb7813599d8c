-- Per-bucket counts from cumulative latency buckets.
-- needs: clean_points
WITH p AS (SELECT host, job, ts, le, value, CASE WHEN le = '+Inf' THEN 'Infinity'::DOUBLE ELSE try_cast(le AS DOUBLE) END AS b FROM clean_points WHERE metric = 'request_latency_bucket'),
g AS (SELECT host, job, le, dense_rank() OVER (PARTITION BY host, job ORDER BY b) AS gr FROM (SELECT DISTINCT host, job, le, b FROM p WHERE b IS NOT NULL)),
x AS (SELECT p.*, g.gr, row_number() OVER w AS bound_rank, lag(g.gr) OVER w AS pg, lag(value) OVER w AS pv
      FROM p LEFT JOIN g ON p.host = g.host AND p.job = g.job AND p.le = g.le WINDOW w AS (PARTITION BY p.host, p.job, p.ts ORDER BY p.b NULLS LAST))
SELECT host, job, ts, le, CAST(bound_rank AS INT) AS bound_rank,
       CASE WHEN gr = 1 THEN value WHEN gr IS NOT NULL AND pg = gr - 1 THEN value - pv END AS count FROM x
