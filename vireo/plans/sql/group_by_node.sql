-- Cpu series summed by job per grid bucket.
-- needs: fill_series_gaps
SELECT job AS node, bucket, sum(avg_value) AS value, count(avg_value) AS n_series FROM fill_series_gaps WHERE metric = 'cpu_usage' GROUP BY ALL
