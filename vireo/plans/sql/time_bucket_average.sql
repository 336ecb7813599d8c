-- Five-minute floor buckets per series.
-- needs: clean_points
SELECT metric, host, job, le, to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket, avg(value) AS avg_value, count(*) AS n_points
FROM clean_points GROUP BY ALL
