-- Grid buckets against the same series an hour earlier.
-- needs: fill_series_gaps
SELECT a.host, a.job, a.bucket, a.avg_value AS value, b.avg_value AS shifted, a.avg_value - b.avg_value AS change
FROM fill_series_gaps a LEFT JOIN fill_series_gaps b
  ON a.metric = b.metric AND a.host = b.host AND a.job = b.job AND a.le IS NOT DISTINCT FROM b.le AND b.bucket = a.bucket - INTERVAL 1 HOUR
WHERE a.metric = 'cpu_usage'
