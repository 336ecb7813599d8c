-- Panel statistics per series.
-- needs: clean_points
WITH p AS (
  SELECT *, lag(value) OVER w AS pv, lag(ts) OVER w AS pt FROM clean_points
  WINDOW w AS (PARTITION BY metric, host, job, le ORDER BY ts)
), a AS (
  SELECT metric, host, job, le, sum(value) AS total, min(value) AS min, max(value) AS max, avg(value) AS avg, count(value) AS count,
         arg_min(value, CASE WHEN value IS NOT NULL THEN ts END) AS first,
         min(CASE WHEN value > 0 THEN value END) AS logmin,
         CAST(min(epoch_ms(ts) - epoch_ms(pt)) AS BIGINT) AS time_step_ms, max(ts) AS last_time,
         arg_max(coalesce(value, pv), ts) AS current
  FROM p GROUP BY ALL
)
SELECT metric, host, job, le, total, min, max, avg, count, first, max - min AS range, logmin, time_step_ms, last_time, current, current - first AS diff FROM a
