-- Stacked cpu series per grid bucket in name order.
-- needs: fill_series_gaps
WITH g AS (SELECT job || '.' || host || '.' || metric AS name, bucket, coalesce(avg_value, 0.0) AS value FROM fill_series_gaps WHERE metric = 'cpu_usage')
SELECT name, bucket, value, sum(value) OVER (PARTITION BY bucket ORDER BY name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stacked,
       CASE WHEN sum(value) OVER (PARTITION BY bucket) <> 0 THEN 100.0 * value / sum(value) OVER (PARTITION BY bucket) END AS percent
FROM g
