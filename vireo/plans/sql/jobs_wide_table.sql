-- Mean cpu per job and five-minute bucket as columns.
-- needs: clean_points
SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket,
       avg(value) FILTER (WHERE job = 'spark-executor') AS spark_executor,
       avg(value) FILTER (WHERE job = 'model-server') AS model_server,
       avg(value) FILTER (WHERE job = 'gateway') AS gateway
FROM clean_points WHERE metric = 'cpu_usage' GROUP BY 1
