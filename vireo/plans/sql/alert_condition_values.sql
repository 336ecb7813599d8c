-- Every active condition, tick and matching series reduced over its window (brute-force range join).
-- needs: clean_points
WITH c AS (
  SELECT DISTINCT ON (c.rule_id, c.position) c.*, r.frequency_sec
  FROM alert_conditions c JOIN alert_rules r ON r.rule_id = c.rule_id WHERE NOT r.paused
),
s AS (SELECT DISTINCT metric, host, job, le FROM clean_points),
m AS (SELECT c.rule_id, c.position, c.reducer, c.from_sec, c.to_sec, c.frequency_sec, s.metric, s.host, s.job, s.le
      FROM c JOIN s ON s.metric = c.metric WHERE s.host GLOB c.host_pattern),
t AS (SELECT m.*, TIMESTAMPTZ '2018-01-20 00:00:00+00' + to_seconds(k.k * m.frequency_sec) AS tick
      FROM m, LATERAL range(1, CAST(floor(172800 / m.frequency_sec) AS BIGINT) + 1) AS k(k)),
a AS (
  SELECT t.rule_id, t.position, t.tick, t.host, t.job, any_value(t.reducer) AS reducer,
         avg(p.value) AS avg, sum(p.value) AS sum, min(p.value) AS min, max(p.value) AS max, median(p.value) AS median,
         arg_max(p.value, p.ts) FILTER (WHERE p.value IS NOT NULL) AS last, count(p.ts) AS n_all, count(p.value) AS n_nn,
         arg_max(p.value, p.ts, 2) FILTER (WHERE p.value IS NOT NULL) AS top2
  FROM t LEFT JOIN clean_points p
    ON p.metric = t.metric AND p.host = t.host AND p.job = t.job AND p.le IS NOT DISTINCT FROM t.le
   AND p.ts >= t.tick - to_seconds(t.from_sec) AND p.ts <= t.tick - to_seconds(t.to_sec)
  GROUP BY t.rule_id, t.position, t.tick, t.host, t.job, t.le
)
SELECT rule_id, position, tick, host, job,
  CASE WHEN n_all = 0 THEN NULL ELSE CASE reducer WHEN 'avg' THEN avg WHEN 'sum' THEN sum WHEN 'min' THEN min WHEN 'max' THEN max WHEN 'median' THEN median
    WHEN 'last' THEN last WHEN 'count' THEN CAST(n_all AS DOUBLE) WHEN 'count_non_null' THEN CAST(nullif(n_nn, 0) AS DOUBLE)
    WHEN 'diff' THEN CASE WHEN n_nn = 1 THEN 0.0 WHEN n_nn > 1 THEN top2[1] - top2[2] END
    WHEN 'percent_diff' THEN CASE WHEN n_nn = 1 THEN 0.0 WHEN n_nn > 1 AND top2[2] <> 0 THEN abs((top2[1] - top2[2]) / top2[2] * 100) END
  END END AS value
FROM a
