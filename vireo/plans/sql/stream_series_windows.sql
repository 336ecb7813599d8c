-- One-minute windows of every series after removing exact repeats.
WITH d AS (SELECT DISTINCT * FROM metric_points)
SELECT metric, host, job, le, to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start,
       avg(CASE WHEN isnan(value) THEN NULL ELSE value END) AS avg_value, count(*) AS n_points
FROM d GROUP BY ALL
