-- Band and label of each cpu series' current value.
-- needs: clean_points
WITH p AS (SELECT *, lag(value) OVER (PARTITION BY metric, host, job, le ORDER BY ts) AS pv FROM clean_points WHERE metric = 'cpu_usage'),
c AS (SELECT host, job, arg_max(coalesce(value, pv), ts) AS current FROM p GROUP BY ALL)
SELECT host, job, current, CAST(CASE WHEN current IS NULL OR isnan(current) OR isinf(current) THEN NULL WHEN current >= 80 THEN 2 WHEN current >= 50 THEN 1 ELSE 0 END AS INT) AS band,
       CASE WHEN current IS NULL THEN 'no data' WHEN current BETWEEN 0 AND 50 THEN 'low' WHEN current BETWEEN 50 AND 80 THEN 'medium' WHEN current BETWEEN 80 AND 100 THEN 'high' END AS label
FROM c
