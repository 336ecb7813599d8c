-- Carry forward and linear interpolation on the grid.
-- needs: fill_series_gaps
WITH x AS (
  SELECT *, epoch(bucket) AS t,
    last_value(avg_value IGNORE NULLS) OVER (PARTITION BY metric, host, job, le ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
    last_value(CASE WHEN avg_value IS NOT NULL THEN epoch(bucket) END IGNORE NULLS) OVER (PARTITION BY metric, host, job, le ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t0,
    first_value(avg_value IGNORE NULLS) OVER (PARTITION BY metric, host, job, le ORDER BY bucket ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1,
    first_value(CASE WHEN avg_value IS NOT NULL THEN epoch(bucket) END IGNORE NULLS) OVER (PARTITION BY metric, host, job, le ORDER BY bucket ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS t1
  FROM fill_series_gaps
)
SELECT metric, host, job, le, bucket, v0 AS prev_value,
       CASE WHEN avg_value IS NOT NULL THEN avg_value WHEN t1 > t0 THEN v0 + (v1 - v0) * (t - t0) / (t1 - t0) END AS linear_value
FROM x
