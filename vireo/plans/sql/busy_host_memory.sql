-- Memory series whose name belongs to a busy cpu series, or one line of zeros.
-- needs: clean_points, fill_series_gaps
WITH busy AS (
  SELECT job || '.' || host || '.mem_usage' AS name FROM clean_points WHERE metric = 'cpu_usage' GROUP BY job, host HAVING max(value) > 90),
found AS (
  SELECT job || '.' || host || '.' || metric AS name, host, job, bucket, avg_value AS value FROM fill_series_gaps
  WHERE job || '.' || host || '.' || metric IN (SELECT name FROM busy))
SELECT * FROM found
UNION ALL
SELECT 'constantLine(0)', NULL, NULL, unnest(generate_series(TIMESTAMPTZ '2018-01-20 00:00:00+00', TIMESTAMPTZ '2018-01-21 23:55:00+00', INTERVAL 5 MINUTE)), 0
WHERE NOT EXISTS (SELECT 1 FROM found)
