-- Host minutes without a cpu row.
WITH h AS (SELECT DISTINCT host FROM metric_points WHERE metric = 'cpu_usage'),
g AS (SELECT host, unnest(generate_series(TIMESTAMPTZ '2018-01-20 00:00:00+00', TIMESTAMPTZ '2018-01-21 23:59:00+00', INTERVAL 1 MINUTE)) AS minute FROM h),
p AS (SELECT DISTINCT host, to_timestamp(floor(epoch(ts) / 60) * 60) AS minute FROM metric_points WHERE metric = 'cpu_usage')
SELECT g.host, g.minute FROM g WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.host = g.host AND p.minute = g.minute)
