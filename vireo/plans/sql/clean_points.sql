-- One point per series and ts: NaN as null, the largest non-null value wins.
SELECT metric, host, job, le, ts, max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS value
FROM metric_points GROUP BY metric, host, job, le, ts
