-- Alert reducers per series.
-- needs: clean_points
WITH nn AS (
  SELECT *, row_number() OVER (PARTITION BY metric, host, job, le ORDER BY ts DESC) AS r
  FROM clean_points WHERE value IS NOT NULL
), two AS (
  SELECT metric, host, job, le, max(CASE WHEN r = 1 THEN value END) AS v1, max(CASE WHEN r = 2 THEN value END) AS v2, count(*) AS k
  FROM nn GROUP BY ALL
), a AS (
  SELECT metric, host, job, le, avg(value) AS avg, sum(value) AS sum, min(value) AS min, max(value) AS max,
         median(value) AS median, arg_max(value, CASE WHEN value IS NOT NULL THEN ts END) AS last,
         count(*) AS n_all, CASE WHEN count(value) > 0 THEN count(value) END AS n_non_null
  FROM clean_points GROUP BY ALL
)
SELECT a.*, CASE WHEN t.k = 1 THEN 0.0 WHEN t.k > 1 THEN t.v1 - t.v2 END AS diff,
       CASE WHEN t.k = 1 THEN 0.0 WHEN t.k > 1 AND t.v2 <> 0 THEN abs((t.v1 - t.v2) / t.v2 * 100) END AS percent_diff
FROM a LEFT JOIN two t ON a.metric = t.metric AND a.host = t.host AND a.job = t.job AND a.le IS NOT DISTINCT FROM t.le
