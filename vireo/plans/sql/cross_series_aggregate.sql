-- All cpu series combined per grid bucket.
-- needs: fill_series_gaps
SELECT bucket, sum(avg_value) AS sum, avg(avg_value) AS avg, min(avg_value) AS min, max(avg_value) AS max, stddev_pop(avg_value) AS stddev,
       count(avg_value) AS n_series, quantile_disc(avg_value, 0.5) AS p50
FROM fill_series_gaps WHERE metric = 'cpu_usage' GROUP BY bucket
