-- cpu points minus the two earliest and two latest of long series.
-- needs: clean_points
WITH p AS (
  SELECT host, job, ts, value, row_number() OVER (PARTITION BY metric, host, job, le ORDER BY ts) AS a,
         row_number() OVER (PARTITION BY metric, host, job, le ORDER BY ts DESC) AS d, count(*) OVER (PARTITION BY metric, host, job, le) AS n
  FROM clean_points WHERE metric = 'cpu_usage'
)
SELECT host, job, ts, value FROM p WHERE n <= 4 OR (a > 2 AND d > 2)
