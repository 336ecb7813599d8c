-- Five-minute by ten-point cell counts of cpu usage.
-- needs: clean_points
WITH c AS (
  SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS x, floor(value / 10) * 10 AS y, count(*) AS count
  FROM clean_points WHERE metric = 'cpu_usage' AND value IS NOT NULL GROUP BY 1, 2
)
SELECT x, y, y + 10 AS y_top, count, min(count) OVER () AS min_count, max(count) OVER () AS max_count FROM c
