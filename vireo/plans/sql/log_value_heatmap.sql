-- Hourly base-2 heatmap of memory values.
-- needs: clean_points
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS x, CASE WHEN value = 0 THEN 0.0 ELSE pow(2, floor(log2(value))) END AS y, count(*) AS count
FROM clean_points WHERE metric = 'mem_usage' AND value IS NOT NULL AND value >= 0 GROUP BY ALL
