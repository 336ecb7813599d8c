-- Cpu series outside the 5th to 95th percentile of all series.
-- needs: fill_series_gaps
WITH g AS (SELECT host, job, bucket, avg_value AS v FROM fill_series_gaps WHERE metric = 'cpu_usage' AND avg_value IS NOT NULL),
b AS (SELECT bucket, quantile_cont(v, 0.05) AS lo, quantile_cont(v, 0.95) AS hi FROM g GROUP BY bucket),
s AS (SELECT host, job, avg(v) AS avg, count(*) FILTER (WHERE v < lo - 1e-9 * abs(lo) OR v > hi + 1e-9 * abs(hi)) AS n FROM g JOIN b USING (bucket) GROUP BY ALL),
a AS (SELECT quantile_cont(avg, 0.05) AS lo, quantile_cont(avg, 0.95) AS hi FROM s)
SELECT host, job, avg, avg < lo - 1e-9 * abs(lo) OR avg > hi + 1e-9 * abs(hi) AS average_outside, n AS buckets_outside, n > 0 AS ever_outside FROM s, a
