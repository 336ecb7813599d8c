-- Five-minute cpu averages in long form.
-- needs: time_bucket_average
SELECT job || '.' || host || '.' || metric AS series, bucket AS time, avg_value AS value FROM time_bucket_average WHERE metric = 'cpu_usage'
