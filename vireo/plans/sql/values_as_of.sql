-- Last non-null memory value at or before each hourly probe.
-- needs: clean_points
WITH s AS (SELECT DISTINCT host, job FROM clean_points WHERE metric = 'mem_usage'),
pr AS (SELECT s.*, unnest(generate_series(TIMESTAMPTZ '2018-01-20 01:00:00+00', TIMESTAMPTZ '2018-01-22 00:00:00+00', INTERVAL 1 HOUR)) AS probe FROM s),
l AS (SELECT pr.host, pr.job, pr.probe, max(p.ts) AS value_ts FROM pr LEFT JOIN clean_points p
      ON p.metric = 'mem_usage' AND p.host = pr.host AND p.job = pr.job AND p.ts <= pr.probe AND p.value IS NOT NULL GROUP BY ALL)
SELECT l.host, l.job, l.probe, p.value, l.value_ts FROM l LEFT JOIN clean_points p
  ON p.metric = 'mem_usage' AND p.host = l.host AND p.job = l.job AND p.ts = l.value_ts
