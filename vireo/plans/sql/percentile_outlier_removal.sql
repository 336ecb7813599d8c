-- cpu points above the series' 95th percentile nulled.
-- needs: clean_points
WITH t AS (SELECT metric, host, job, le, quantile_disc(value, 0.95) AS threshold FROM clean_points WHERE metric = 'cpu_usage' GROUP BY ALL)
SELECT p.host, p.job, p.ts, CASE WHEN p.value <= t.threshold THEN p.value END AS value, t.threshold
FROM clean_points p JOIN t ON p.metric = t.metric AND p.host = t.host AND p.job = t.job AND p.le IS NOT DISTINCT FROM t.le
