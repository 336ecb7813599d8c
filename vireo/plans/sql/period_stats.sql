-- Hourly cpu stats on the 48-hour grid.
-- needs: clean_points
WITH s AS (SELECT DISTINCT host, job FROM clean_points WHERE metric = 'cpu_usage'),
g AS (SELECT s.*, unnest(generate_series(TIMESTAMPTZ '2018-01-20 00:00:00+00', TIMESTAMPTZ '2018-01-21 23:00:00+00', INTERVAL 1 HOUR)) AS hour FROM s),
v AS (SELECT host, job, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, value FROM clean_points WHERE metric = 'cpu_usage' AND value IS NOT NULL),
a AS (SELECT host, job, hour, avg(value) AS avg, max(value) AS max, min(value) AS min, sum(value) AS sum, count(*) AS sample_count,
             quantile_disc(value, 0.99) AS p99 FROM v GROUP BY ALL)
SELECT g.host, g.job, g.hour, a.avg, a.max, a.min, a.sum, coalesce(a.sample_count, 0) AS sample_count, a.p99
FROM g LEFT JOIN a ON g.host = a.host AND g.job = a.job AND g.hour = a.hour
