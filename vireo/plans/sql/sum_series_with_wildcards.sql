-- Series combined over hosts.
-- needs: clean_points, time_bucket_average
SELECT job || '.' || metric AS name, le, bucket, sum(avg_value) AS sum, avg(avg_value) AS avg, count(*) AS n_series
FROM time_bucket_average WHERE avg_value IS NOT NULL GROUP BY ALL
