-- Point-wise transforms of cpu usage.
-- needs: clean_points
SELECT host, job, ts, value * 0.01 AS scaled, value - 50 AS offset, CASE WHEN value > 0 THEN log10(value) END AS log10,
       CASE WHEN value >= 0 THEN sqrt(value) END AS sqrt, CASE WHEN value <> 0 THEN 1.0 / value END AS inverted,
       coalesce(value, 0.0) AS null_as_zero, CASE WHEN value <= 90 THEN value END AS above_removed,
       value - min(value) OVER (PARTITION BY metric, host, job, le) AS offset_to_zero
FROM clean_points WHERE metric = 'cpu_usage'
